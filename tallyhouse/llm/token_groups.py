"""Groups of similar shingle sets, stored as a token union and each member's indices into it.

The union is the group's row of the token-group matrix (Li, Yu and Koudas, VLDB 2021). A query's
overlap with the union is an upper bound on its overlap with any member, so most groups are pruned.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.blocks import (
    find_sorted,
    sizes_to_offsets,
    offsets_to_parent_indices,
)
from tallyhouse.llm.shingle_sets import SimilarityConfig

_ARRAY_DTYPES = {
    "sizes": np.int64,
    "n_shared": np.int64,
    "tokens": np.int64,
    "columns": np.int32,
}
GROUP_DDL = f"struct<digests array<string>, {', '.join(name + ' binary' for name in _ARRAY_DTYPES)}>"

_CELLS_PER_PRODUCT = 2**21


@dataclass(frozen=True)
class TokenGroup:
    """Shingle sets with their full ``sizes``. Each stores only ``n_shared`` tokens, rarest first."""

    digests: np.ndarray
    sizes: np.ndarray
    n_shared: np.ndarray
    tokens: np.ndarray
    columns: np.ndarray

    @classmethod
    def of(
        cls,
        digests: np.ndarray,
        sizes: np.ndarray,
        n_shared: np.ndarray,
        shared_tokens: np.ndarray,
    ) -> "TokenGroup":
        """Build a group from its members' concatenated shared tokens."""
        tokens, columns = np.unique(shared_tokens, return_inverse=True)
        return cls(digests, sizes, n_shared, tokens, columns.astype(np.int32))

    @classmethod
    def from_record(cls, record: Mapping) -> "TokenGroup":
        """Deserialize a record produced by ``to_record``."""
        arrays = {
            name: np.frombuffer(record[name], dtype)
            for name, dtype in _ARRAY_DTYPES.items()
        }
        return cls(np.array(record["digests"]), **arrays)

    def to_record(self) -> dict:
        """Serialize the group to a record matching ``GROUP_DDL``."""
        arrays = {name: getattr(self, name).tobytes() for name in _ARRAY_DTYPES}
        return {"digests": self.digests.tolist(), **arrays}

    def subset(self, mask: np.ndarray) -> "TokenGroup":
        """Return a group of the members selected by a boolean mask."""
        shared_tokens = self.tokens[self.columns[np.repeat(mask, self.n_shared)]]
        return self.of(
            self.digests[mask], self.sizes[mask], self.n_shared[mask], shared_tokens
        )

    def prefix_tokens(self, min_overlap: np.ndarray) -> np.ndarray:
        """Return the members' rarest tokens for prefix filtering.

        Any set that shares ``min_overlap`` tokens with a member contains at least one of them.
        """
        offsets = sizes_to_offsets(self.n_shared)
        prefix_ends = np.repeat(offsets[1:] - min_overlap, self.n_shared)
        return self.tokens[
            np.unique(self.columns[np.arange(offsets[-1]) <= prefix_ends])
        ]

    def may_link(self, other: "TokenGroup", similarity: SimilarityConfig) -> np.ndarray:
        """Return a mask of candidate members, using overlap with the other union as an upper bound."""
        in_union = (find_sorted(other.tokens, self.tokens) >= 0)[self.columns]
        max_overlap = np.diff(
            sizes_to_offsets(in_union)[sizes_to_offsets(self.n_shared)]
        )
        max_overlap = np.minimum(max_overlap, other.n_shared.max())
        best_case_size = np.maximum(
            other.sizes.min(), max_overlap + (other.sizes - other.n_shared).min()
        )
        return similarity.links(max_overlap, self.sizes, best_case_size)

    def links(self, other: "TokenGroup", similarity: SimilarityConfig) -> np.ndarray:
        """Compute the exact pairwise match matrix by multiplying the groups' incidence matrices."""
        common_tokens = np.intersect1d(self.tokens, other.tokens, assume_unique=True)
        chunk_size = max(
            1, _CELLS_PER_PRODUCT // max(len(self.sizes), len(other.sizes))
        )
        overlaps = np.zeros((len(self.sizes), len(other.sizes)), np.int32)
        for left, right in zip(
            self._incidence(common_tokens, chunk_size),
            other._incidence(common_tokens, chunk_size),
        ):
            overlaps += (left @ right.T).astype(np.int32)
        return np.array(
            [
                similarity.links(row, size, other.sizes)
                for row, size in zip(overlaps, self.sizes)
            ]
        )

    def _incidence(self, tokens: np.ndarray, chunk_size: int) -> Iterator[np.ndarray]:
        columns = find_sorted(tokens, self.tokens)[self.columns]
        order = np.argsort(columns)
        rows = offsets_to_parent_indices(sizes_to_offsets(self.n_shared))[order]
        columns = columns[order]
        for start in range(0, len(tokens), chunk_size):
            matrix = np.zeros(
                (len(self.sizes), min(chunk_size, len(tokens) - start)), np.float32
            )
            cells = slice(*np.searchsorted(columns, [start, start + chunk_size]))
            matrix[rows[cells], columns[cells] - start] = 1
            yield matrix


def label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of an adjacency matrix with the lowest index in its connected component."""
    roots = np.full(len(adjacency), -1)
    for root in range(len(adjacency)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


def find_connecting_edges(
    queries: TokenGroup, group: TokenGroup, similarity: SimilarityConfig
) -> Iterator[tuple[str, str]]:
    """Yield digest pairs, at most one per member, that preserve cross-group match connectivity."""
    if not (is_candidate := queries.may_link(group, similarity)).any():
        return
    queries = queries.subset(is_candidate)
    if not (is_candidate := group.may_link(queries, similarity)).any():
        return
    group = group.subset(is_candidate)
    n_queries = len(queries.digests)
    digests = [*queries.digests.tolist(), *group.digests.tolist()]
    adjacency = np.zeros((len(digests), len(digests)), bool)
    adjacency[:n_queries, n_queries:] = queries.links(group, similarity)
    for digest, root in zip(
        digests, label_connected_components(adjacency | adjacency.T)
    ):
        if digest != digests[root]:
            yield digest, digests[root]
