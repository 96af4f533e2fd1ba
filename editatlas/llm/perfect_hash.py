"""Minimal perfect hashing: map n 64-bit keys to slots 0 to n - 1 without collisions.

Implements hash and displace (Belazzougui, Botelho and Dietzfelbinger, 2009). Buckets average two
keys, and each stores a pilot: the first seed that maps all its keys to free slots. A singleton
bucket encodes its slot directly. A lookup reads a single pilot, regardless of n.
"""

from __future__ import annotations

import itertools

import numpy as np

from editatlas.llm.batches import mix64

PILOT_DTYPE = np.dtype("<i4")

_BUCKET_SEED, _FINGERPRINT_SEED = -1, -2


def bucket_count(size: int) -> int:
    """Return the number of buckets (one pilot each) for a table of ``size`` keys."""
    return size // 2 + 1


def bucket_indices(keys: np.ndarray, size: int) -> np.ndarray:
    """Return each key's bucket index, which is also the index of its pilot."""
    return (_hash(keys, _BUCKET_SEED) % np.uint64(bucket_count(size))).astype(np.int64)


def slot_indices(keys: np.ndarray, pilots: np.ndarray | int, size: int) -> np.ndarray:
    """Return each key's slot given its pilot. Keys not in the table map to an arbitrary slot."""
    return np.where(
        pilots < 0, ~pilots, (_hash(keys, pilots) % np.uint64(size)).astype(np.int64)
    )


def compute_fingerprints(keys: np.ndarray) -> np.ndarray:
    """Compute the collision-free fingerprints stored in slots to reject unknown keys."""
    return _hash(keys, _FINGERPRINT_SEED)


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find pilots for distinct keys, placing large buckets first while most slots are free."""
    size = len(keys)
    if (np.diff(np.sort(keys)) == 0).any():
        raise ValueError("keys must be distinct")
    bucket_ids = bucket_indices(keys, size)
    order = np.argsort(bucket_ids)
    keys, bucket_ids = keys[order], bucket_ids[order]
    bucket_sizes = np.bincount(bucket_ids)[bucket_ids]
    pilots = np.zeros(bucket_count(size), PILOT_DTYPE)
    is_free = np.ones(size, bool)
    for bucket_size in range(bucket_sizes.max(initial=0), 1, -1):
        pending = np.flatnonzero(bucket_sizes == bucket_size).reshape(-1, bucket_size)
        for pilot in itertools.count():
            if not len(pending):
                break
            candidate_slots = slot_indices(keys[pending], pilot, size)
            is_placed = is_free[candidate_slots].all(axis=1)
            is_placed[is_placed] = _is_first_occurrence(candidate_slots[is_placed]).all(
                axis=1
            )
            pilots[bucket_ids[pending[is_placed, 0]]] = pilot
            is_free[candidate_slots[is_placed]] = False
            pending = pending[~is_placed]
    pilots[bucket_ids[bucket_sizes == 1]] = ~np.flatnonzero(is_free)
    return pilots


def _is_first_occurrence(slots: np.ndarray) -> np.ndarray:
    is_first = np.zeros(slots.size, bool)
    is_first[np.unique(slots, return_index=True)[1]] = True
    return is_first.reshape(slots.shape)


def _hash(keys: np.ndarray, seeds: np.ndarray | int) -> np.ndarray:
    salts = mix64(np.atleast_1d(seeds).astype(np.int64).view(np.uint64))
    return mix64(mix64(keys.view(np.uint64)) + salts)
