"""A cuckoo filter for 128-bit keys (Fan et al. 2014), with vectorized inserts and lookups."""

import numpy as np

from spokecast.llm.batches import mix64

SLOTS = 4
MAX_KICKS = 500
INITIAL_LOAD_FACTOR = 0.8


class CuckooFilter:
    """An approximate membership filter that supports deletion.

    It has no false negatives and a false positive rate of about 1 in 10,000.

    Keys are rows of two uniformly distributed 64-bit words. One selects a bucket and the other
    gives a 16-bit fingerprint, stored in that bucket or an alternate derived from the fingerprint.
    """

    def __init__(self, serialized: bytes):
        self._slots = np.frombuffer(serialized, np.uint16).reshape(-1, SLOTS).copy()

    @classmethod
    def of(cls, keys: np.ndarray) -> "CuckooFilter":
        """Build the smallest filter that holds the given distinct keys with spare capacity."""
        num_buckets = 1 << int(len(keys) / SLOTS / INITIAL_LOAD_FACTOR).bit_length()
        while not (cuckoo_filter := cls(bytes(2 * SLOTS * num_buckets))).insert(keys):
            num_buckets *= 2
        return cuckoo_filter

    def to_bytes(self) -> bytes:
        """Serialize the filter in the format accepted by the constructor."""
        return self._slots.tobytes()

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the filter."""
        buckets, fingerprints = self._locate(keys)
        candidate_slots = np.hstack(
            [self._slots[buckets], self._slots[self._other(buckets, fingerprints)]]
        )
        return (candidate_slots == fingerprints[:, None]).any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """Insert keys not yet present. Return False if the filter is full and must be rebuilt."""
        buckets, fingerprints = self._locate(keys)
        rng = np.random.default_rng(0)
        for _ in range(MAX_KICKS):
            if not len(fingerprints):
                break
            target_buckets, first_idx = np.unique(buckets, return_index=True)
            is_empty = self._slots[target_buckets] == 0
            eviction_slots = rng.integers(SLOTS, size=len(target_buckets))
            slot_idx = np.where(
                is_empty.any(axis=1), is_empty.argmax(axis=1), eviction_slots
            )
            self._slots[target_buckets, slot_idx], fingerprints[first_idx] = (
                fingerprints[first_idx],
                self._slots[target_buckets, slot_idx],
            )
            buckets = self._other(buckets, fingerprints)[fingerprints > 0]
            fingerprints = fingerprints[fingerprints > 0]
        return not len(fingerprints)

    def delete(self, keys: np.ndarray) -> None:
        """Delete keys, which must be present in the filter."""
        buckets, fingerprints = self._locate(keys)
        while len(fingerprints):
            in_bucket = (self._slots[buckets] == fingerprints[:, None]).any(axis=1)
            buckets = np.where(in_bucket, buckets, self._other(buckets, fingerprints))
            target_buckets, first_idx = np.unique(buckets, return_index=True)
            is_match = self._slots[target_buckets] == fingerprints[first_idx, None]
            if not is_match.any(axis=1).all():
                raise KeyError("cannot delete a key that was never inserted")
            self._slots[target_buckets, is_match.argmax(axis=1)] = 0
            buckets = np.delete(buckets, first_idx)
            fingerprints = np.delete(fingerprints, first_idx)

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        buckets = keys[:, 0] % np.uint64(len(self._slots))
        return buckets.astype(np.int64), (keys[:, 1] % np.uint64(0xFFFF) + 1).astype(
            np.uint16
        )

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return buckets ^ (
            mix64(fingerprints.astype(np.uint64)) % np.uint64(len(self._slots))
        ).astype(np.int64)
