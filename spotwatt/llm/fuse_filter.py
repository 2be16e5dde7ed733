"""A static binary fuse filter (Graf and Lemire, 2022) over the 64-bit keys of a single task.

It uses about nine bits per key, has no false negatives, and has a false positive rate of 1/256.
"""

import math
from itertools import count
from typing import NamedTuple

import numpy as np


class FuseFilter(NamedTuple):
    """Approximate membership filter. A key matches if its three cells, in consecutive segments, XOR to its fingerprint."""

    seed: int
    segment_length: int
    cells: bytes

    @staticmethod
    def build(keys: np.ndarray) -> "FuseFilter":
        """Build a filter from keys that may contain duplicates. Seeds are tried in order; retries are rarely needed."""
        keys = np.unique(keys)
        n_keys = max(len(keys), 2)
        # Sizing parameters from the paper for a 3-wise filter.
        segment_length = 2 ** min(18, int(math.log(n_keys, 3.33) + 2.25))
        capacity = n_keys * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n_keys))
        cells = np.zeros(
            max(3, math.ceil(capacity / segment_length)) * segment_length, np.uint8
        )
        for seed in count():
            fingerprints, slots = _hash_to_cells(keys, seed, segment_length, len(cells))
            rounds = _peel(slots, len(cells))
            if sum(len(peeled) for peeled, _ in rounds) == len(keys):
                for peeled, singleton_slots in reversed(rounds):
                    cells[singleton_slots] = fingerprints[
                        peeled
                    ] ^ np.bitwise_xor.reduce(cells[slots[peeled]], axis=1)
                return FuseFilter(seed, segment_length, cells.tobytes())

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask that is False for keys that are definitely absent."""
        cells = np.frombuffer(self.cells, np.uint8)
        fingerprints, slots = _hash_to_cells(
            keys, self.seed, self.segment_length, len(cells)
        )
        return np.bitwise_xor.reduce(cells[slots], axis=1) == fingerprints


def murmur3_fmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the MurmurHash3 finalizer."""
    for multiplier in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        values = (values ^ (values >> 33)) * np.uint64(multiplier)
    return values ^ (values >> 33)


def _hash_to_cells(
    keys: np.ndarray, seed: int, segment_length: int, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's fingerprint and its three cell indices."""
    hashes = murmur3_fmix64(keys.astype(np.uint64) + np.uint64(seed))
    segments = ((hashes >> 8) % (n_cells // segment_length - 2))[:, None] + np.arange(
        3, dtype=np.uint64
    )
    offsets = (
        murmur3_fmix64(hashes + 1)[:, None] >> np.array([0, 21, 42], np.uint64)
    ) % segment_length
    return hashes.astype(np.uint8), (segments * segment_length + offsets).astype(
        np.intp
    )


def _peel(slots: np.ndarray, n_cells: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Repeatedly remove keys that map to a degree-one cell, and return the key and cell indices of each round."""
    degrees = np.bincount(slots.ravel(), minlength=n_cells)
    key_index_sums = np.zeros(n_cells, np.int64)
    np.add.at(key_index_sums, slots.ravel(), np.repeat(np.arange(len(slots)), 3))
    rounds = []
    singleton_slots = np.flatnonzero(degrees == 1)
    while singleton_slots.size:
        peeled, first_indices = np.unique(
            key_index_sums[singleton_slots], return_index=True
        )
        rounds.append((peeled, singleton_slots[first_indices]))
        peeled_slots = slots[peeled].ravel()
        np.subtract.at(degrees, peeled_slots, 1)
        np.subtract.at(key_index_sums, peeled_slots, np.repeat(peeled, 3))
        singleton_slots = peeled_slots[degrees[peeled_slots] == 1]
    return rounds
