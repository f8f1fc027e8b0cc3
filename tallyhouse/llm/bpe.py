"""Byte-pair encoding (BPE) and decoding, with merges vectorized across words in NumPy.

The symbols of all words are stored in one flat array. Each iteration looks up the rank of every new
adjacent pair by binary search over the sorted pair keys, then merges each word's lowest-ranked
pair. Words longer than the longest token merge at multiple positions per iteration, so text without
whitespace does not cause straggler tasks.

Token ids and decoded texts match those of the ``tokenizers`` library for the same file, without
added special tokens, truncation or padding. That library is only used to normalise and pre-tokenize
chunks that are not plain words, so that both use the same Unicode tables. No shuffle is required.
"""

import json
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_compact
from tokenizers import Tokenizer

from tallyhouse.llm.blocks import (
    BlockFunction,
    to_list_array,
    find_sorted,
    flatten_list_array,
    map_blocks,
    sizes_to_offsets,
    offsets_to_parent_indices,
    find_run_starts,
    to_utf8_buffers,
    text_or_empty,
)
from tallyhouse.llm.chunks import (
    ALPHABET,
    CODEPOINT_TO_BYTE,
    ENCODER_BLOCK_SIZE,
    PLAIN_WORD_PATTERN,
    ChunkEncoder,
    read_tokenizer,
)

_NO_MERGE = np.iinfo(np.int32).max


def encode(
    docs: DataFrame, tokenizer: str, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Tokenize each row's full ``text`` and return the ``carry`` columns and ``token_ids``.

    Null and empty texts produce an empty list. Null ids and duplicate rows are preserved, other
    columns are ignored, and empty input produces empty output.
    """

    def make_block_fn(vocabulary: Vocabulary) -> BlockFunction:
        encoder = vocabulary.encoder()
        return lambda texts: [encoder(texts)]

    return _map_with_vocabulary(
        docs, text_or_empty(), tokenizer, make_block_fn, "token_ids array<int>", carry
    )


def decode(
    encoded: DataFrame, tokenizer: str, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``token_ids`` and return the ``carry`` columns and ``text``.

    Special tokens are included. A null list decodes to an empty string. Null and out-of-vocabulary
    ids within a list are skipped.
    """

    def make_block_fn(vocabulary: Vocabulary) -> BlockFunction:
        return lambda ids: [vocabulary.decode(ids)]

    return _map_with_vocabulary(
        encoded,
        array_compact("token_ids"),
        tokenizer,
        make_block_fn,
        "text string",
        carry,
    )


def round_trip(
    docs: DataFrame, tokenizer: str, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Tokenize as in ``encode``, and decode the ids into a ``decoded`` column in the same pass."""

    def make_block_fn(vocabulary: Vocabulary) -> BlockFunction:
        encoder = vocabulary.encoder()
        return lambda texts: [ids := encoder(texts), vocabulary.decode(ids)]

    result_schema = "token_ids array<int>, decoded string"
    return _map_with_vocabulary(
        docs, text_or_empty(), tokenizer, make_block_fn, result_schema, carry
    )


class MergeTable:
    """Lookup table of BPE merge rules, keyed by the ids of the left and right symbols.

    A pair can only lose a symbol to a token built from a nearby pair. A pair with no lower rank
    within the maximum token length (``reach``) is therefore guaranteed to merge, and can be merged
    immediately.
    """

    def __init__(self, merges: np.ndarray, reach: int):
        """Index ``merges``, which has one (left id, right id, merged id) row per rank."""
        creation_ranks = np.full(merges.max(initial=0) + 1, -1)
        np.maximum.at(creation_ranks, merges[:, 2], np.arange(len(merges)))
        if (creation_ranks[merges[:, :2]].max(axis=1) > np.arange(len(merges))).any():
            raise ValueError(
                "Each merge must rank after those that make its two symbols"
            )
        self._reach = reach
        keys = merges[:, 0].astype(np.int64) << 32 | merges[:, 1]
        order = np.argsort(keys)
        self._keys = keys[order]
        self._ranks = np.append(order, _NO_MERGE).astype(np.int32)
        self._results = merges[:, 2].astype(np.int32)

    def merge(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges to each word and return the token ids and updated word offsets."""
        token_ids = np.full(len(symbols), -1, np.int32)
        symbols, word_indices, positions = (
            symbols.copy(),
            offsets_to_parent_indices(offsets),
            np.arange(len(symbols)),
        )
        ranks, is_stale = np.empty(len(symbols), np.int32), np.ones(len(symbols), bool)
        while len(symbols):
            ranks[is_stale] = _NO_MERGE
            pairs = np.flatnonzero(
                is_stale[:-1] & (word_indices[:-1] == word_indices[1:])
            )
            keys = symbols[pairs].astype(np.int64) << 32 | symbols[pairs + 1]
            ranks[pairs] = self._ranks[find_sorted(self._keys, keys)]

            candidates, is_active = self._lowest_nearby(ranks, word_indices)
            token_ids[positions[~is_active]] = symbols[~is_active]

            merge_indices = _select_non_overlapping_pairs(candidates, ranks)
            symbols[merge_indices] = self._results[ranks[merge_indices]]
            is_active[merge_indices + 1] = False
            is_stale = np.zeros(len(symbols), bool)
            is_stale[merge_indices] = is_stale[merge_indices - 1] = True
            remaining = np.flatnonzero(is_active)
            symbols, word_indices, positions, ranks, is_stale = (
                column[remaining]
                for column in (symbols, word_indices, positions, ranks, is_stale)
            )
        return token_ids[token_ids >= 0], sizes_to_offsets(token_ids >= 0)[offsets]

    def _lowest_nearby(
        self, ranks: np.ndarray, word_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs of locally minimal rank, and a mask of symbols in unfinished words."""
        is_window_start = np.diff(word_indices, prepend=-1) != 0
        is_window_start[:: self._reach] = True
        window_starts = np.flatnonzero(is_window_start)
        window_min = np.minimum.reduceat(ranks, window_starts)
        first_windows = find_run_starts(word_indices[window_starts])
        prev_min = np.roll(window_min, 1)
        next_min = np.roll(window_min, -1)
        prev_min[first_windows] = next_min[first_windows - 1] = _NO_MERGE
        target_ranks = np.where(
            (window_min <= prev_min)
            & (window_min <= next_min)
            & (window_min != _NO_MERGE),
            window_min,
            -1,
        )
        is_candidate = ranks == np.repeat(
            target_ranks, np.diff(window_starts, append=len(word_indices))
        )
        is_active = np.minimum.reduceat(window_min, first_windows) != _NO_MERGE
        return np.flatnonzero(is_candidate), np.repeat(
            is_active, np.diff(window_starts[first_windows], append=len(word_indices))
        )


class Vocabulary:
    """An array-backed tokenizer definition of fixed size, built once and sent to every task."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        token_to_id = spec["model"]["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [
            (token_to_id[left], token_to_id[right], token_to_id[left + right])
            for left, right in pairs
        ]
        self._merges = MergeTable(
            np.array(merges, np.int32).reshape(-1, 3), max(map(len, token_to_id))
        )
        suffix = model.get("end_of_word_suffix") or ""
        self._inner = np.array([token_to_id[char] for char in ALPHABET], np.int32)
        self._last = np.array(
            [token_to_id[char + suffix] for char in ALPHABET], np.int32
        )
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }

        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        (probe,) = self._split(" A")
        self._lowers = probe.islower()
        self._keeps_space = probe.startswith(b" ")

        self._restores_bytes = spec["decoder"] is not None
        id_to_token = {
            token_id: token for token, token_id in (token_to_id | self._special).items()
        }
        id_to_bytes = {
            token_id: self._spell(token) for token_id, token in id_to_token.items()
        }
        self._tokens = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )

    def encoder(self) -> ChunkEncoder:
        """Return a callable that encodes texts as lists of token ids."""
        return ChunkEncoder(self._encode_chunks, list(self._special))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids. Tokens are joined with spaces if no decoder is configured."""
        ids, offsets = flatten_list_array(id_lists)
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        in_vocabulary = tokens.is_valid().to_numpy(zero_copy_only=False)
        tokens = to_list_array(
            tokens.drop_null(), sizes_to_offsets(in_vocabulary)[offsets]
        )
        joined = pc.binary_join(tokens, b"" if self._restores_bytes else b" ")
        return pa.array(
            [raw.decode(errors="replace") for raw in joined.to_pylist()], pa.string()
        )

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        words, chunk_indices, special_ids = self._words(chunks)
        data, offsets = to_utf8_buffers(
            words.take(np.argsort(chunk_indices, kind="stable"))
        )
        chunk_offsets = sizes_to_offsets(
            np.bincount(chunk_indices, minlength=len(chunks))
        )
        symbols = self._inner[data]
        word_ends = offsets[1:] - 1
        symbols[word_ends] = self._last[data[word_ends]]
        symbols[offsets[chunk_offsets[list(special_ids)]]] = list(special_ids.values())
        ids, offsets = self._merges.merge(symbols, offsets)
        return to_list_array(ids, offsets[chunk_offsets])

    def _words(self, chunks: pa.Array) -> tuple[pa.Array, np.ndarray, dict[int, int]]:
        """Return all words, each word's chunk index, and special token ids by chunk index."""
        is_plain = np.asarray(pc.match_substring_regex(chunks, PLAIN_WORD_PATTERN))
        plain_words = chunks.filter(is_plain)
        plain_words = pc.utf8_lower(plain_words) if self._lowers else plain_words
        plain_words = (
            plain_words if self._keeps_space else pc.ascii_ltrim(plain_words, " ")
        )
        other_words = []
        chunk_indices = np.flatnonzero(is_plain).tolist()
        special_ids = {}
        for index, chunk in zip(
            np.flatnonzero(~is_plain), chunks.filter(~is_plain).to_pylist()
        ):
            if chunk in self._special:
                special_ids[index] = self._special[chunk]
            # Use a one-byte placeholder, since a special token is a single symbol.
            words = [b"?"] if index in special_ids else self._split(chunk)
            other_words += words
            chunk_indices += [index] * len(words)
        words = pa.concat_arrays(
            [plain_words.cast(pa.binary()), pa.array(other_words, pa.binary())]
        )
        return words, np.array(chunk_indices, int), special_ids

    def _split(self, chunk: str) -> list[bytes]:
        if self._normalizer is not None:
            chunk = self._normalizer.normalize_str(chunk)
        return [
            _token_to_bytes(word)
            for word, _ in self._pre_tokenizer.pre_tokenize_str(chunk)
        ]

    def _spell(self, token: str) -> bytes:
        is_byte_level = self._restores_bytes and CODEPOINT_TO_BYTE.keys() >= set(
            map(ord, token)
        )
        return _token_to_bytes(token) if is_byte_level else token.encode()


def _map_with_vocabulary(
    rows: DataFrame,
    input_col: Column,
    tokenizer: str,
    make_block_fn: Callable[[Vocabulary], BlockFunction],
    result_schema: str,
    carry: Sequence[str],
) -> DataFrame:
    vocabulary = Vocabulary(read_tokenizer(tokenizer))
    return map_blocks(
        rows,
        input_col,
        lambda: make_block_fn(vocabulary),
        result_schema,
        carry,
        ENCODER_BLOCK_SIZE,
    )


def _token_to_bytes(token: str) -> bytes:
    return token.translate(CODEPOINT_TO_BYTE).encode("latin-1")


def _select_non_overlapping_pairs(pairs: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Select every other pair, from the left, in each overlapping run (e.g. a repeated letter).

    A run is deferred if its first pair is not in ``pairs``, because its start may still shift.
    """
    run_starts = find_run_starts(pairs - np.arange(len(pairs)))
    first_pairs = np.repeat(pairs[run_starts], np.diff(run_starts, append=len(pairs)))
    return pairs[
        ((pairs - first_pairs) % 2 == 0)
        & (ranks[first_pairs - 1] != ranks[first_pairs])
    ]
