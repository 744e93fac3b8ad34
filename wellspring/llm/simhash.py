"""64-bit SimHash fingerprints from hashed features."""

from __future__ import annotations

import numpy as np
import xxhash

BITS = 64
#: Features whose bits are spread out at once.
BLOCK = 1 << 16


def joined_shingles(words: list[bytes], size: int) -> list[bytes]:
    """All runs of `size` words joined by spaces, repeats included; the whole sequence when it is shorter."""
    if len(words) <= size:
        return [b" ".join(words)] if words else []
    text = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1).tolist()
    return [text[a : b - 1] for a, b in zip([0, *ends], ends[size - 1 :])]


def shingle_hashes(shingles: list[bytes], seed: int = 42) -> np.ndarray:
    """XXH64 of each shingle."""
    digest = xxhash.xxh64_digest
    return np.frombuffer(b"".join([digest(s, seed) for s in shingles]), dtype=">u8")


def fingerprint(hashes: np.ndarray) -> int:
    """A bit is 1 if it is set in over half the hashes; zero without hashes."""
    counts = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(hashes), BLOCK):
        block = hashes[i : i + BLOCK].astype(">u8")
        counts += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")
