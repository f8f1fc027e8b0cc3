"""Chunk-level deduplication and caching, so that each distinct word is tokenized once.

Texts are split into chunks at boundaries that no token can span in any context. A chunk is
typically a word with its leading space. Its token ids are therefore context-independent, and can be
computed once and reused.
"""

import json
import os
import re
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.blocks import to_list_array, from_utf8_buffers, to_utf8_buffers

ENCODER_BLOCK_SIZE = 2**22
"""Bytes of text per encoder call. Larger blocks have fewer distinct chunks per byte."""

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
CODEPOINT_TO_BYTE = {byte: byte for byte in _PRINTABLE} | dict(
    enumerate((byte for byte in range(256) if byte not in _PRINTABLE), 0x100)
)
ALPHABET = "".join(map(chr, sorted(CODEPOINT_TO_BYTE, key=CODEPOINT_TO_BYTE.get)))

PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
"""Matches chunks that no pre-tokenizer splits any further."""

# Normalizer and pre-tokenizer steps for which the chunk boundaries are known to be safe.
_WORD_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SUPPORTED_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
)
_SUPPORTED_STEPS_WITHOUT_SPACES = (
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
)
_MAX_CACHED_CHUNKS = 500_000

_BYTES = np.arange(256)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in _BYTES])
_IS_SPACE = np.array([bytes([byte]).isspace() for byte in _BYTES])
_ENDS_WORD = (_BYTES < 0x80) & ~_IS_LETTER
# In UTF-8, non-ASCII whitespace starts with one of these four lead bytes.
_NEVER_SPACE = (_BYTES > 0x20) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])


def read_tokenizer(path: str) -> str:
    """The JSON of a byte-level BPE tokenizer. A bare name is looked up in ``$TOKENIZER_DIR``.

    A file with steps under which chunks might not be independent is refused.
    """
    tokenizer_json = Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(
        encoding="utf-8"
    )
    spec = json.loads(tokenizer_json)
    steps = [
        *_flatten_steps(spec["normalizer"]),
        *_flatten_steps(spec["pre_tokenizer"]),
    ]
    drops_spaces = _SUPPORTED_STEPS_WITHOUT_SPACES[0] in steps
    supported_steps = (
        _SUPPORTED_STEPS_WITHOUT_SPACES if drops_spaces else _SUPPORTED_STEPS
    )
    model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        spec["model"]["type"] != "BPE"
        or [step["type"] for step in steps[-1:]] != ["ByteLevel"]
        or not all(
            any(step | expected == step for expected in supported_steps)
            for step in steps
        )
        or any(spec["model"].get(option) for option in model_options)
        or any(
            token[option] for token in spec["added_tokens"] for option in token_options
        )
        or any(step["type"] != "ByteLevel" for step in _flatten_steps(spec["decoder"]))
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return tokenizer_json


class ChunkEncoder:
    """Tokenizes texts by encoding distinct chunks, caching results until the cache is full."""

    def __init__(
        self,
        encode_fn: Callable[[pa.Array], pa.ListArray],
        special_tokens: Sequence[str],
    ):
        self._encode = encode_fn
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(
            ("|".join(map(re.escape, longest_first)) or "(?!)").encode()
        )
        self._known = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        data, offsets = to_utf8_buffers(texts)
        boundaries = self._cuts(data, offsets)
        chunks = from_utf8_buffers(data, boundaries).dictionary_encode()
        ids = self._look_up(chunks.dictionary).take(chunks.indices)
        return to_list_array(
            ids.values, ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        )

    def _look_up(self, chunks: pa.Array) -> pa.ListArray:
        indices = np.array(pc.index_in(chunks, self._known).fill_null(-1))
        cache_misses = chunks.filter(indices < 0)
        indices[indices < 0] = len(self._known) + np.arange(len(cache_misses))
        ids = pa.concat_arrays([self._ids, self._encode(cache_misses)])
        if len(self._known) < _MAX_CACHED_CHUNKS:
            self._known, self._ids = pa.concat_arrays([self._known, cache_misses]), ids
        return ids.take(indices)

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of the chunk boundaries.

        Boundaries fall around special tokens, after Latin words, and at the last character of a
        whitespace run.
        """
        special_spans = [
            match.span()
            for start, end in zip(offsets.tolist(), offsets[1:].tolist())
            for match in self._special.finditer(data, start, end)
        ]
        forced_boundaries = np.concatenate(
            [offsets, np.array(special_spans, np.int64).ravel()]
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[forced_boundaries] = True

        is_last_space = (
            _IS_SPACE[data[:-1]] & _NEVER_SPACE[data[1:]] & ~is_boundary[1:-1]
        )
        is_boundary[:-2] |= is_last_space
        is_boundary[1:-1] |= is_last_space & (data[:-1] != ord(" "))

        # All characters with the lead byte C3 are letters, except × and ÷.
        is_letter = _IS_LETTER[data]
        is_letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
        is_boundary[1:-1] |= is_letter[:-1] & _ENDS_WORD[data[1:]]

        for start, end in special_spans:
            is_boundary[start + 1 : end] = False
        return np.flatnonzero(is_boundary)


def _flatten_steps(step: Mapping | None) -> list[Mapping]:
    if step is None:
        return []
    children = step.get("normalizers") or step.get("pretokenizers")
    return (
        [leaf for child in children for leaf in _flatten_steps(child)]
        if children
        else [step]
    )
