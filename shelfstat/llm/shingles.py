"""Word shingles of whole texts as 64-bit hashes, computed for many texts at once with NumPy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
#: Bytes hashed at a time; longer texts are hashed alone.
CHUNK_BYTES = 1 << 20
#: Lower-cases A-Z and turns the six white-space characters into spaces.
FOLD = bytes(c + 32 if 65 <= c <= 90 else 32 if c == 32 or 9 <= c <= 13 else c for c in range(256))
_BASE = 0x9E3779B97F4A7C15 | 1
_STEP = 0xC2B2AE3D27D4EB4F | 1


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, count: int) -> np.ndarray:
    """``base`` to the power 0, 1, 2 and so on, modulo 2**64."""
    steps = np.full(count, base & (2**64 - 1), np.uint64)
    if count:
        steps[0] = 1
    return np.multiply.accumulate(steps)


class WordHasher:
    """Hashes the words of folded text; equal words hash alike wherever they stand."""

    def __init__(self) -> None:
        self.up = self.down = np.empty(0, np.uint64)

    def __call__(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The start and the hash of every run of bytes other than spaces."""
        if len(data) > len(self.up):
            size = max(len(data), CHUNK_BYTES) + 1
            self.up, self.down = powers(_BASE, size), powers(pow(_BASE, -1, 2**64), size)
        letters = np.frombuffer(data, np.uint8)
        inside = np.concatenate(([False], letters != 32, [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((letters.astype(np.uint64) + np.uint64(1)) * self.up[: len(data)], out=sums[1:])
        return starts, mixed((sums[ends] - sums[starts]) * self.down[starts])


def _shingled(words: np.ndarray, size: int) -> np.ndarray:
    """The distinct shingles of one word sequence, in ascending order."""
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    total = np.full(count, size, np.uint64)
    for k, factor in enumerate(powers(_STEP, size + 1)[1:]):
        total += words[k : k + count] * factor
    return np.unique(mixed(total))


def hashed_words(texts: Iterable[bytes | None], fold: bytes = FOLD) -> Iterator[np.ndarray]:
    """The hashes of each text's words in turn; ``fold`` maps bytes to what they count as, a space parts words."""
    hasher = WordHasher()
    group: list[bytes] = []
    held = 0
    for text in texts:
        data = (text or b"").translate(fold)
        if group and held + len(data) > CHUNK_BYTES:
            yield from _words_of(group, hasher)
            group, held = [], 0
        group.append(data)
        held += len(data) + 1
    yield from _words_of(group, hasher)


def _words_of(group: list[bytes], hasher: WordHasher) -> Iterator[np.ndarray]:
    starts, words = hasher(b" ".join(group))
    ends = np.cumsum([len(data) + 1 for data in group])
    yield from np.split(words, np.searchsorted(starts, ends[:-1])) if group else ()


def shingle_sets(texts: Iterable[bytes | None], size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Each text's set of ``size``-word shingles, sorted; shorter texts have one of all their words."""
    for words in hashed_words(texts):
        yield _shingled(words, size)


def each_text(column: pa.Array) -> Iterator[bytes | None]:
    """The texts of a column one at a time, so that a batch of long ones is not held twice."""
    return (text.as_py() for text in column)


def released(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in turn; the memory that Arrow keeps for later after each goes back to the system.

    Python workers are reused, so what a batch of long texts took would stay with them.
    """
    for batch in batches:
        yield batch
        del batch
        pa.default_memory_pool().release_unused()
