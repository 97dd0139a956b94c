"""Connected components by iterative graph contraction, implemented with Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from eventfeat.functions import named
from eventfeat.llm.common.staging import stage


def connected_components(links: DataFrame) -> DataFrame:
    """Map each `node` in the edge list (`a`, `b`) to its component's representative, `leader`.

    Each iteration merges every node into the minimum of its closed neighbourhood. Ordering by
    value collapses star graphs immediately. Every third iteration orders by a reseeded hash
    instead, which shrinks any path by a constant factor, so the iteration count is logarithmic.
    See Bögeholz, Brand and Todor, "In-database Connected Component Analysis" (2020).
    """
    links, mappings = _stage_links(links), []
    while not links.isEmpty():
        sort_key = (
            f"xxhash64({len(mappings)}, other)" if len(mappings) % 3 == 2 else "other"
        )
        neighbourhoods = links.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, other)"
        )
        min_neighbours = neighbourhoods.groupBy("node").agg(
            *named(leader=f"min_by(other, {sort_key})")
        )
        mappings.append(stage(min_neighbours, "leaders"))
        links = _stage_links(
            _relabel_nodes(_relabel_nodes(links, "a", mappings[-1]), "b", mappings[-1])
        )

    leaders = (
        mappings.pop() if mappings else links.selectExpr("a AS node", "b AS leader")
    )
    for mapping in reversed(mappings):
        leaders = _relabel_nodes(mapping, "leader", leaders)
    return leaders


def _relabel_nodes(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in `column` with its leader, leaving unmatched nodes unchanged."""
    labels = leaders.selectExpr(f"node AS {column}", "leader AS new_name")
    joined = df.join(labels, column, "left")
    return joined.withColumn(column, coalesce("new_name", column)).select(*df.columns)


def _stage_links(links: DataFrame) -> DataFrame:
    normalised = links.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return stage(normalised.distinct(), "links")
