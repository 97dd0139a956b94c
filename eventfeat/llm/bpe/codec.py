"""Encode and decode Arrow arrays using a byte-level BPE tokenizer file."""

from __future__ import annotations

import json
import re
import struct
import unicodedata
from collections.abc import Callable
from functools import cache, partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers

from eventfeat.llm.bpe.backtracking import BacktrackingEncoder, BoundedCache
from eventfeat.llm.common.batches import list_array, sizes_to_offsets

# Default split pattern of the `ByteLevel` pre-tokenizer, used if the file does not specify one.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Encoder symbols are bytes. With an end-of-word suffix, this is added to each word's last byte.
_END_OF_WORD_OFFSET = 256
_NON_LATIN_PATTERN = re.compile(r"[^\x00-\u021f]")


class Codec:
    """Byte-level BPE codec. Raises ValueError if the tokenizer file uses an unsupported step."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        _require_supported(
            model["type"] == "BPE" and not any(map(model.get, unsupported_options)),
            "model",
        )
        flags = ("single_word", "lstrip", "rstrip", "normalized")
        _require_supported(
            not any(token[flag] for token in added_tokens for flag in flags),
            "kind of added token",
        )
        _require_supported(
            spec["decoder"] is None or spec["decoder"]["type"] == "ByteLevel", "decoder"
        )

        self._normalizers = [
            _build_normalizer(s)
            for s in _flatten_steps(spec["normalizer"], "normalizers")
        ]
        self._split = _build_pre_tokenizer(
            _flatten_steps(spec["pre_tokenizer"], "pretokenizers")
        )
        spec_without_vocab = {**spec, "model": {**model, "vocab": {}, "merges": []}}
        self._file_steps = tokenizers.Tokenizer.from_str(json.dumps(spec_without_vocab))
        self._special = {token["content"]: token["id"] for token in added_tokens}
        special_patterns = map(re.escape, sorted(self._special, key=len, reverse=True))
        self._around_special = re.compile(
            f"({'|'.join(special_patterns) or '(?!)'})"
        ).split

        self._suffix = model["end_of_word_suffix"] or ""
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        symbols = {name: self._symbols_of(name) for name in model["vocab"]}
        self._encoder = BacktrackingEncoder(
            {symbols[name]: token_id for name, token_id in model["vocab"].items()},
            [(symbols[left], symbols[right]) for left, right in merges],
        )
        self._encoded = BoundedCache(self._encode_piece)

        # Without a decoder, `tokenizers` joins the raw token strings with spaces.
        self._separator = b"" if spec["decoder"] else b" "
        to_bytes = _token_to_bytes if spec["decoder"] else str.encode
        id_to_bytes = {
            token_id: to_bytes(name) for name, token_id in model["vocab"].items()
        }
        id_to_bytes |= {
            token_id: name.encode() for name, token_id in self._special.items()
        }
        # Store all token bytes in one contiguous buffer, with offsets indexed by token ID.
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token IDs."""
        packed = [self._encode_text(text) for text in texts.to_pylist()]
        token_counts = np.array([len(ids) // 4 for ids in packed], np.int64)
        return list_array(
            np.frombuffer(b"".join(packed), "<i4"), sizes_to_offsets(token_counts)
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token IDs to text, skipping null and unknown IDs."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        is_unknown = (ids < 0) | (ids >= len(self._spellings))
        token_bytes = self._spellings.take(pa.array(ids, mask=is_unknown))
        offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        null_indices = pc.indices_nonzero(token_bytes.is_null()).to_numpy()
        byte_lists = list_array(
            token_bytes.drop_null(), offsets - np.searchsorted(null_indices, offsets)
        )
        joined = pc.binary_join(byte_lists, self._separator).to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _encode_text(self, text: str) -> bytes:
        packed = []
        for segment in self._around_special(text):
            if segment in self._special:
                packed.append(struct.pack("<I", self._special[segment]))
            else:
                packed.extend(map(self._encoded.__getitem__, self._pieces(segment)))
        return b"".join(packed)

    def _pieces(self, text: str) -> list[str]:
        if all(map(_is_unicode_stable, set(_NON_LATIN_PATTERN.findall(text)))):
            for normalize in self._normalizers:
                text = normalize(text)
            return self._split(text)
        # Fall back to the slower `tokenizers` library, whose Unicode tables define the format.
        if self._file_steps.normalizer is not None:
            text = self._file_steps.normalizer.normalize_str(text)
        pre_tokens = self._file_steps.pre_tokenizer.pre_tokenize_str(text)
        return [text[start:stop] for _, (start, stop) in pre_tokens]

    def _encode_piece(self, piece: str) -> bytes:
        token_ids = self._encoder.encode(
            _bytes_to_symbols(piece.encode(), ends_word=bool(self._suffix))
        )
        return struct.pack(f"<{len(token_ids)}I", *token_ids)

    def _symbols_of(self, name: str) -> str:
        stem = name.removesuffix(self._suffix)
        return _bytes_to_symbols(_token_to_bytes(stem), ends_word=stem != name)


def _bytes_to_symbols(data: bytes, ends_word: bool) -> str:
    symbols = data.decode("latin-1")
    return symbols[:-1] + chr(_END_OF_WORD_OFFSET + data[-1]) if ends_word else symbols


def _build_unicode_to_byte_map() -> dict[int, int]:
    """Map the code points used in tokenizer files to bytes.

    Visible Latin-1 bytes use their own code point; the rest are assigned U+0100 onwards.
    """
    extra_code_points = count(256)
    is_visible = [chr(byte).isprintable() and chr(byte) != " " for byte in range(256)]
    return {
        byte if is_visible[byte] else next(extra_code_points): byte
        for byte in range(256)
    }


_UNICODE_TO_BYTE = _build_unicode_to_byte_map()


def _token_to_bytes(name: str) -> bytes:
    return name.translate(_UNICODE_TO_BYTE).encode("latin-1")


@cache
def _is_unicode_stable(character: str) -> bool:
    """Check whether category, composition and lowercasing agree across recent Unicode versions."""
    category = unicodedata.category(character)
    is_unchanged = category == unicodedata.ucd_3_2_0.category(character) != "Cn"
    return is_unchanged or category[0] in "PS"


def _flatten_steps(step: dict | None, key: str) -> list[dict]:
    return [] if step is None else step[key] if step["type"] == "Sequence" else [step]


def _build_normalizer(step: dict) -> Callable[[str], str]:
    if step["type"] == "NFC":
        return partial(unicodedata.normalize, "NFC")
    if step["type"] == "Lowercase":
        return _lowercase_per_character
    _require_supported(
        step["type"] == "Replace" and "Regex" in step["pattern"], "normalizer"
    )
    pattern = regex.compile(step["pattern"]["Regex"])
    replacement = step["content"]
    return partial(pattern.sub, replacement.replace("\\", r"\\"), concurrent=False)


def _lowercase_per_character(text: str) -> str:
    """Lowercase each character independently, avoiding the final-sigma rule of `str.lower`."""
    return text.replace("Σ", "σ").lower()


def _build_pre_tokenizer(steps: list[dict]) -> Callable[[str], list[str]]:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            pattern = BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            _require_supported(regex.compile(pattern).groups == 0, "split pattern")
        case _:
            _require_supported(False, "pre-tokenizer")
    # By default, `regex` releases the GIL on every match, which is slow.
    return partial(regex.compile(pattern).findall, concurrent=False)


def _require_supported(is_supported: bool, component: str) -> None:
    if not is_supported:
        raise ValueError(f"the tokenizer file's {component} is not supported")
