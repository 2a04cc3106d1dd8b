"""Texts as NumPy arrays, for the tasks that hash them."""

import ctypes
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are worked on in pieces of about this size, whose arrays stay in the processor's cache.
CHUNK_BYTES = 1 << 19

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of some texts end to end, and the offset of each text and of the last one's end."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pieces(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive runs of whole texts of about ``size`` bytes, each with the index of its first text."""
    if len(texts):
        firsts = np.flatnonzero(
            np.diff(to_utf8_buffers(texts)[1][:-1] // size, prepend=-1)
        )
        for first, end in zip(firsts, [*firsts[1:], len(texts)], strict=True):
            yield first, texts[first:end]
            # Arrow would keep what the piece needed, and a worker outlives its task.
            pa.default_memory_pool().release_unused()
        _trim_heap()


def _trim_heap() -> None:
    """Hand back the freed arrays that the GNU C library would keep, also while a worker is idle."""
    if sys.platform == "linux" and hasattr(library := ctypes.CDLL(None), "malloc_trim"):
        library.malloc_trim(0)


def to_letter_code_points(
    texts: list[str], with_digits: bool
) -> tuple[np.ndarray, np.ndarray]:
    """The code points of lower-cased texts, with 0 before and after each text and for every non-letter.

    Also returns the place of the 0 before each text, and of the very last one.
    """
    lowered = [text.lower() for text in texts]
    codes = np.frombuffer("\0".join(["", *lowered, ""]).encode("utf-32-le"), np.uint32)
    is_kept = str.isalnum if with_digits else str.isalpha
    table = np.zeros(int(codes.max()) + 1, np.uint32)
    for code in [*range(min(128, len(table))), *np.unique(codes[codes > 127]).tolist()]:
        table[code] = code if is_kept(chr(code)) else 0
    return table.take(codes), lengths_to_offsets([len(text) + 1 for text in lowered])


def lengths_to_offsets(lengths) -> np.ndarray:
    """Where runs of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of several ranges, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def runs(keys: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each value of a sorted array, with the slice that it fills."""
    values, firsts, counts = np.unique(keys, return_index=True, return_counts=True)
    return zip(
        values.tolist(),
        map(slice, firsts.tolist(), (firsts + counts).tolist()),
        strict=True,
    )


def flatten_binary_column(column: pa.Array | pa.ChunkedArray, dtype) -> np.ndarray:
    """The values that the cells of a binary column hold, end to end."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)
