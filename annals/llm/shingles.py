"""Hashed word shingles for near-duplicate detection."""

import hashlib

import numpy as np

from annals.llm.vectors import HASH_MULTIPLIER, to_letter_code_points, mix64

SHINGLE_WORDS = 5

_HASH_MULTIPLIER_INVERSE = np.uint64(pow(int(HASH_MULTIPLIER), -1, 1 << 64))


def hash_shingles(texts: list[str], size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Return the 64-bit hashes of each text's ``size``-word shingles, in order and including duplicates.

    Words are lowercased runs of letters and digits. A text with fewer than ``size`` words produces a single
    shingle of all its words, and a text with no words is hashed as is.
    """
    codes, offsets = to_letter_code_points(texts, with_digits=True)
    is_word_char = codes > 0
    word_starts = np.flatnonzero(is_word_char[1:] > is_word_char[:-1]) + 1
    # Polynomial hash per word: sum its terms of one global polynomial, then shift to position 0 with the modular inverse.
    powers, inverses = (
        np.cumprod(np.full(len(codes), base))
        for base in (HASH_MULTIPLIER, _HASH_MULTIPLIER_INVERSE)
    )
    word_hashes = mix64(
        np.add.reduceat(powers * codes, word_starts) * inverses[word_starts]
    )
    num_shingles = max(len(word_hashes) - size + 1, 0)
    hashes = word_hashes[:num_shingles]
    for pos in range(1, size):
        hashes = hashes * HASH_MULTIPLIER + word_hashes[pos : pos + num_shingles]
    hashes, word_offsets = mix64(hashes), np.searchsorted(word_starts, offsets).tolist()
    return [
        (
            hashes[start : end - size + 1]
            if end - start >= size
            else _hash_content(word_hashes[start:end].tobytes() or text.encode())
        )
        for text, start, end in zip(
            texts, word_offsets[:-1], word_offsets[1:], strict=True
        )
    ]


def _hash_content(content: bytes) -> np.ndarray:
    return np.frombuffer(hashlib.blake2b(content, digest_size=8).digest(), np.uint64)
