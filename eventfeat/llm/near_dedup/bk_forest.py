"""A forest of BK-trees over 64-bit fingerprints, with vectorised level-by-level build and search.

A node's children are keyed by their Hamming distance to it. By the triangle inequality, a query at
distance d from a node can only match in subtrees whose keys lie within the search radius of d.
See Burkhard and Keller, "Some Approaches to Best-Match File Searching" (1973).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from eventfeat.llm.common.batches import concat_ranges

# Distances range from 0 to 64, so an edge is encoded as `parent * _NUM_DISTANCES + distance`.
_NUM_DISTANCES = 65
_MAX_VISITS_PER_BATCH = 1 << 15


class BkForest:
    """One BK-tree per distinct id in `trees`, where `fingerprints[i]` belongs to `trees[i]`."""

    def __init__(self, trees: np.ndarray, fingerprints: np.ndarray) -> None:
        self._fingerprints = fingerprints.view(np.uint64)
        self._trees, self._roots, tree_idx = np.unique(
            trees, return_index=True, return_inverse=True
        )
        pending = np.delete(np.arange(len(trees)), self._roots)
        parents = self._roots[tree_idx[pending]]
        edges, children = [pending[:0]], [pending[:0]]
        while len(pending):
            # The first node with each edge key becomes the child; the rest go into its subtree.
            edge_keys = parents * _NUM_DISTANCES + self._distances(
                self._fingerprints[pending], parents
            )
            new_edges, first_idx, edge_idx = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            edges.append(new_edges)
            children.append(pending[first_idx])
            pending, parents = np.delete(pending, first_idx), np.delete(
                pending[first_idx][edge_idx], first_idx
            )
        edges = np.concatenate(edges)
        order = np.argsort(edges)
        self._edges = edges[order]
        self._children = np.concatenate(children)[order]

    def search(
        self,
        trees: np.ndarray,
        queries: np.ndarray,
        radius: int,
        one_is_enough: bool = False,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (query indices, node indices) for matches within `radius`.

        Each query searches only its own tree. With `one_is_enough`, it stops descending once it
        has a match.
        """
        queries, done = queries.view(np.uint64), np.zeros(len(queries), bool)
        query_idx = np.flatnonzero(np.isin(trees, self._trees))
        stack = [
            (query_idx, self._roots[np.searchsorted(self._trees, trees[query_idx])])
        ]
        while stack:
            query_idx, nodes = stack.pop()
            if len(query_idx) > _MAX_VISITS_PER_BATCH:
                stack.extend(
                    zip(np.array_split(query_idx, 2), np.array_split(nodes, 2))
                )
            elif len(query_idx):
                distances = self._distances(queries[query_idx], nodes)
                is_match = distances <= radius
                yield query_idx[is_match], nodes[is_match]
                min_keys = nodes * _NUM_DISTANCES + np.maximum(distances - radius, 0)
                max_keys = nodes * _NUM_DISTANCES + np.minimum(
                    distances + radius, _NUM_DISTANCES - 1
                )
                starts = np.searchsorted(self._edges, min_keys)
                counts = np.searchsorted(self._edges, max_keys, "right") - starts
                if one_is_enough:
                    done[query_idx[is_match]] = True
                    counts[done[query_idx]] = 0
                stack.append(
                    (
                        np.repeat(query_idx, counts),
                        self._children[concat_ranges(starts, counts)],
                    )
                )

    def _distances(self, fingerprints: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return np.bitwise_count(fingerprints ^ self._fingerprints[nodes]).astype(
            np.int64
        )
