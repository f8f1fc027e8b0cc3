"""Minimal perfect hashing by hash and displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

N keys are hashed into N buckets. Each bucket stores a pilot: a seed that maps its keys to free
slots or, for a single-key bucket, the bitwise complement of its slot. Every slot from 0 to N - 1 is
used exactly once.
"""

import numpy as np

from tallyhouse.llm.blocks import mix64


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find pilots for distinct, well-mixed 64-bit keys, vectorized over buckets of equal size."""
    n_keys = len(keys)
    if len(np.unique(keys)) < n_keys:
        raise ValueError("The keys of a perfect hash must be distinct")
    buckets = bucket_index(keys, n_keys)
    bucket_sizes = np.bincount(buckets, minlength=n_keys)[buckets]
    pilots = np.zeros(n_keys, np.int32)
    occupied = np.zeros(n_keys, bool)
    for size in np.unique(bucket_sizes[bucket_sizes > 1])[::-1]:
        key_indices = np.flatnonzero(bucket_sizes == size)
        pending = key_indices[np.argsort(buckets[key_indices], kind="stable")].reshape(
            -1, size
        )
        while len(pending):
            pilots[buckets[pending[:, 0]]] += 1
            slots = slot_index(keys[pending], pilots[buckets[pending]], n_keys)
            is_first_in_slot = np.zeros(slots.size, bool)
            is_first_in_slot[np.unique(slots, return_index=True)[1]] = True
            collision_free = (
                is_first_in_slot.reshape(slots.shape) & ~occupied[slots]
            ).all(axis=1)
            occupied[slots[collision_free]] = True
            pending = pending[~collision_free]
    pilots[buckets[bucket_sizes == 1]] = ~np.flatnonzero(~occupied)
    return pilots


def bucket_index(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Return each key's bucket index, used to look up its pilot."""
    return (keys % np.uint64(n_buckets)).astype(np.int64)


def slot_index(keys: np.ndarray, pilots: np.ndarray, n_slots: int) -> np.ndarray:
    """Return each key's slot, given its bucket's pilot. Unknown keys collide with known ones."""
    hashed_slots = mix64(keys ^ mix64(pilots.astype(np.uint64))) % np.uint64(n_slots)
    return np.where(pilots < 0, ~pilots, hashed_slots.astype(np.int64))
