"""A cuckoo filter over SHA-256 digests that resizes on overflow.

See Fan et al., "Cuckoo Filter: Practically Better Than Bloom" (2014).
"""

import random
from array import array

DIGEST_BYTES = 32
SLOTS_PER_BUCKET = 4
INITIAL_BUCKETS = 64
MAX_EVICTIONS = 200
EMPTY = 0
# An odd multiplier that distributes the 16-bit fingerprints across all buckets.
HASH_MULTIPLIER = 0x5BD1E995


class CuckooFilter:
    """A membership filter with no false negatives and a false positive rate of about 1 in 8,000.

    Pass ``slots`` and ``keys`` to restore a serialized filter. Lookups need only the slots. The keys are the
    concatenated live digests, used to rebuild the filter on overflow because fingerprints cannot be rehashed into a
    larger table.
    """

    def __init__(
        self,
        slots: bytes = bytes(2 * SLOTS_PER_BUCKET * INITIAL_BUCKETS),
        keys: bytes = b"",
    ):
        self._slots = array("H", slots)
        self._keys = [
            keys[start : start + DIGEST_BYTES]
            for start in range(0, len(keys), DIGEST_BYTES)
        ]
        self._removed: set[bytes] = set()
        self._random = random.Random(0)

    @property
    def slots(self) -> bytes:
        return self._slots.tobytes()

    @property
    def keys(self) -> list[bytes]:
        return [key for key in self._keys if key not in self._removed]

    def _other_bucket(self, bucket: int, fingerprint: int) -> int:
        """Return a fingerprint's alternate bucket.

        Buckets are identified by their first slot. The bucket count is a power of two, so this is its own inverse.
        """
        return (bucket ^ fingerprint * HASH_MULTIPLIER * SLOTS_PER_BUCKET) % len(
            self._slots
        )

    def _locate(self, digest: bytes) -> tuple[int, int, int]:
        """Derive a fingerprint and two buckets from the digest's last bytes, since the first determine the shard."""
        fingerprint = int.from_bytes(digest[-2:]) or 1
        bucket = int.from_bytes(digest[-8:-2]) * SLOTS_PER_BUCKET % len(self._slots)
        return fingerprint, bucket, self._other_bucket(bucket, fingerprint)

    def _find(self, value: int, *buckets: int) -> int | None:
        for bucket in buckets:
            fingerprints = self._slots[bucket : bucket + SLOTS_PER_BUCKET]
            if value in fingerprints:
                return bucket + fingerprints.index(value)
        return None

    def _settle(self, digest: bytes) -> bool:
        """Try to insert a fingerprint, evicting others to their alternate buckets. On failure, one is dropped."""
        fingerprint, *buckets = self._locate(digest)
        for _ in range(MAX_EVICTIONS):
            if (slot := self._find(EMPTY, *buckets)) is not None:
                self._slots[slot] = fingerprint
                return True
            slot = buckets[-1] + self._random.randrange(SLOTS_PER_BUCKET)
            fingerprint, self._slots[slot] = self._slots[slot], fingerprint
            buckets = [self._other_bucket(buckets[-1], fingerprint)]
        return False

    def __contains__(self, digest: bytes) -> bool:
        return self._find(*self._locate(digest)) is not None

    def add(self, digest: bytes) -> None:
        """Insert a digest, which must not already be present."""
        if digest in self._removed:
            self._removed.remove(digest)
        else:
            self._keys.append(digest)
        inserted = self._settle(digest)
        while not inserted:
            self._slots = array("H", [EMPTY]) * (2 * len(self._slots))
            inserted = all(map(self._settle, self.keys))

    def remove(self, digest: bytes) -> None:
        """Delete a digest known to be present. Deleting an absent one could clear another digest's fingerprint."""
        self._slots[self._find(*self._locate(digest))] = EMPTY
        self._removed.add(digest)
