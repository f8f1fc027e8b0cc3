"""Build the word shingle set of each distinct text, ranked by corpus-wide document frequency.

Texts are hash-partitioned into blocks by digest, which also co-locates exact duplicates. Each block
sends its distinct shingles and their counts to the matching hash buckets, and receives a one-byte
global frequency level per shingle. The shuffle therefore carries about five bytes per shingle and
no document ids, and a shingle found in every document adds only one entry per block to its bucket.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import pmod, xxhash64

from tallyhouse.llm.blocks import (
    find_sorted,
    sizes_to_offsets,
    find_run_starts,
    split_batch,
    to_utf8_buffers,
)
from tallyhouse.llm.words import Words, hash_shingles, sort_within_rows
from tallyhouse.session import shuffle_partitions

# A shingle in n texts has frequency level round(8 * log2(n)), so level 0 means unique to one text.
_LEVELS_PER_DOUBLING = 8
_SETS_SCHEMA = "digest string, size long, family long, typicality double, shared binary"


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if the Jaccard similarity of their ``width``-word shingles reaches ``percent``."""

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A similarity needs a width from 1 and a percentage from 1 to 100"
            )

    def links(
        self, overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        """Return whether the overlap meets the Jaccard threshold, using integer arithmetic."""
        return overlap >= self.least_overlap(size, other_size)

    def least_overlap(
        self, size: np.ndarray, other_size: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the minimum overlap to match a set of ``other_size``, or of any size if None."""
        if other_size is None:
            return -(-size * self.percent // 100)
        return -(-(size + other_size) * self.percent // (100 + self.percent))


def build_shingle_sets(
    texts_df: DataFrame, similarity: SimilarityConfig, n_blocks: int
) -> DataFrame:
    """Return the shingle set ``size`` and similarity join inputs for each distinct ``digest``.

    ``shared`` holds the 64-bit hashes of shingles that also occur in other texts, rarest first.
    Near-duplicates tend to have the same ``family``, and the most representative one has the highest
    ``typicality``. All three are null if the text shares too few shingles with the corpus to match.
    """

    def count_block_shingles(block: pa.Table) -> pa.Table:
        _, hashes, _ = _shingle_block(block, similarity.width)
        unique_hashes, counts = np.unique(hashes, return_counts=True)
        buckets = ((unique_hashes >> 32) * np.uint64(n_blocks) >> 32).astype(np.int32)
        bucket_starts = find_run_starts(buckets)
        return pa.table(
            {
                "bucket": buckets[bucket_starts],
                "sender": pa.repeat(block["block"][0], len(bucket_starts)),
                "keys": _split_to_binary_array(
                    unique_hashes.astype(np.uint32), bucket_starts
                ),
                "counts": _split_to_binary_array(
                    counts.astype(np.uint32), bucket_starts
                ),
            }
        )

    def build_block_sets(block: pa.Table, frequencies: pa.Table) -> pa.Table:
        digests, hashes, offsets = _shingle_block(block, similarity.width)
        block_levels = to_utf8_buffers(
            frequencies.sort_by("bucket")["levels"].combine_chunks()
        )[0]
        sorted_hashes = np.sort(hashes)
        shared_hashes = sorted_hashes[find_run_starts(sorted_hashes)][block_levels > 0]
        levels = np.append(block_levels[block_levels > 0], 0)[
            find_sorted(shared_hashes, hashes)
        ]
        sizes = np.diff(offsets)
        n_shared = np.diff(sizes_to_offsets(levels > 0)[offsets])
        family, typicality, shared = ([None] * len(sizes) for _ in range(3))
        for row in np.flatnonzero(
            (sizes > 0) & (n_shared >= similarity.least_overlap(sizes))
        ):
            row_slice = slice(offsets[row], offsets[row + 1])
            order = np.argsort(levels[row_slice], kind="stable")[-n_shared[row] :]
            row_hashes = hashes[row_slice][order]
            row_levels = levels[row_slice][order]
            # Exclude boilerplate from the family key: it is far more frequent than the median shingle.
            near_median = (
                np.abs(row_levels - row_levels[len(row_levels) // 2])
                <= _LEVELS_PER_DOUBLING
            )
            family[row] = int(row_hashes[near_median].min() >> 1)
            typicality[row], shared[row] = (
                row_levels.sum() / sizes[row],
                row_hashes.tobytes(),
            )
        return pa.table(
            {
                "digest": digests,
                "size": sizes,
                "family": pa.array(family, pa.int64()),
                "typicality": pa.array(typicality, pa.float64()),
                "shared": pa.array(shared, pa.binary()),
            }
        )

    def repartition_and_group(df: DataFrame, id_column: str) -> GroupedData:
        return df.repartitionById(
            shuffle_partitions(df.sparkSession), id_column
        ).groupBy(id_column)

    block_id = pmod(xxhash64("digest"), n_blocks).cast("int")
    blocked_df = texts_df.select(block_id.alias("block"), "digest", "text")
    blocks = repartition_and_group(
        blocked_df.mapInArrow(_deduplicate_within_partition, blocked_df.schema), "block"
    )
    counts_df = blocks.applyInArrow(
        count_block_shingles, "bucket int, sender int, keys binary, counts binary"
    )
    frequencies_df = repartition_and_group(counts_df, "bucket").applyInArrow(
        _count_shingle_frequencies, "sender int, bucket int, levels binary"
    )
    return blocks.cogroup(repartition_and_group(frequencies_df, "sender")).applyInArrow(
        build_block_sets, _SETS_SCHEMA
    )


def _deduplicate_within_partition(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate texts by digest within a partition to avoid shuffling many exact duplicates."""
    seen: set[str] = set()
    for batch in batches:
        for block in split_batch(batch, "text"):
            digests = block["digest"].to_pylist()
            unseen_rows = {
                digest: row for row, digest in enumerate(digests) if digest not in seen
            }
            seen.update(unseen_rows)
            yield block.take(pa.array(unseen_rows.values(), pa.int64()))


def _shingle_block(
    block: pa.Table, width: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct digests, their concatenated sorted shingle sets, and the set offsets."""
    digests, sets, sizes = [], [], []
    for batch in _deduplicate_within_partition(block.to_batches()):
        words = Words.of(pc.ascii_lower(batch["text"]))
        hashes, rows = hash_shingles(words.hashes(), words.rows, width)
        hashes = sort_within_rows(hashes, rows)
        unique_indices = find_run_starts(hashes, rows)
        digests.append(batch["digest"])
        sets.append(hashes[unique_indices])
        sizes.append(np.bincount(rows[unique_indices], minlength=len(batch)))
    return (
        pa.concat_arrays(digests),
        np.concatenate(sets),
        sizes_to_offsets(np.concatenate(sizes)),
    )


def _count_shingle_frequencies(questions: pa.Table) -> pa.Table:
    """Sum per-block counts into frequency levels. 32-bit key collisions can only inflate a level."""
    keys, byte_offsets = to_utf8_buffers(questions["keys"].combine_chunks())
    counts, _ = to_utf8_buffers(questions["counts"].combine_chunks())
    _, key_indices = np.unique(keys.view(np.uint32), return_inverse=True)
    totals = np.bincount(key_indices, counts.view(np.uint32))
    levels = np.minimum(np.rint(_LEVELS_PER_DOUBLING * np.log2(totals)), 255).astype(
        np.uint8
    )
    packed_levels = _split_to_binary_array(levels[key_indices], byte_offsets[:-1] // 4)
    return questions.select(["sender", "bucket"]).append_column("levels", packed_levels)


def _split_to_binary_array(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.array(
        [chunk.tobytes() for chunk in np.split(values, starts)[1:]], pa.binary()
    )
