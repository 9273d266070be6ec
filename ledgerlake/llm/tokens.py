"""Word and shingle hashes for whole batches of texts, without a Python loop per word.

Texts are joined into one byte buffer of about a megabyte.  A running
polynomial sum over the buffer gives every word's hash from two look-ups,
so the cost is a few vector operations per byte.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GROUP_BYTES = 1 << 20

#: The bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True

#: A-Z to a-z; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_powers: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``base ** i`` and ``base ** -i`` modulo 2**64 for i below ``n``."""
    if len(_powers["up"]) < n:
        size = 1 << n.bit_length()
        for key, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[key] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def running_sum(data: np.ndarray) -> np.ndarray:
    """Polynomial prefix sums: the hash of ``data[a:b]`` is ``(sum[b] - sum[a]) * base ** -a``."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(len(data))[0], out=out[1:])
    return out


def grouped(texts: Sequence[bytes], limit: int = GROUP_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``limit`` bytes; a longer text stands alone."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield first, i
            first, size = i, 0
        size += len(text) + 1
    if first < len(texts):
        yield first, len(texts)


def parts(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = 4 * GROUP_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into rows of about ``limit`` bytes of text, so that what is made of them stays small as well."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        edges = np.flatnonzero(np.diff((np.cumsum(sizes) - 1) // limit)) + 1
        for first, last in zip([0, *edges], [*edges, len(batch)]):
            yield batch.slice(first, last - first)


def encode(texts: Sequence[str | None]) -> list[bytes]:
    return [t.encode("utf-8", "surrogatepass") if t else b"" for t in texts]


def word_hashes(texts: Sequence[bytes], fold: np.ndarray = LOWER, gaps: np.ndarray = SPACES):
    """Hashes of all words in order, and where each text's words begin (one more entry than texts)."""
    hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for first, last in grouped(texts):
        part = texts[first:last]
        data = fold[np.frombuffer(b" ".join(part) + b" ", np.uint8)]
        gap = np.ones(len(data) + 1, bool)
        gap[1:] = gaps[data]
        edges = np.flatnonzero(gap[1:] != gap[:-1])
        starts, ends = edges[0::2], edges[1::2]
        total = running_sum(data)
        hashes.append(mix((total[ends] - total[starts]) * powers(len(data))[1][starts]))
        lengths = np.fromiter(map(len, part), np.int64, len(part)) + 1
        begin = np.concatenate([[0], np.cumsum(lengths)])
        counts.append(np.diff(np.searchsorted(starts, begin)))
    return np.concatenate(hashes), np.cumsum(np.concatenate(counts))


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int = 5):
    """Hashes of every run of ``size`` words within a text, in order.

    A text with fewer words gives its whole word sequence as one shingle; a
    text without words gives none.  Returns hashes and bounds as ``word_hashes`` does.
    """
    n = len(words)
    counts = np.diff(bounds)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    if not n:
        return np.zeros(0, np.uint64), np.concatenate([[0], np.cumsum(made)])
    factors = powers(size + 1)[0]
    total = words * factors[1]
    for k in range(1, size):
        total[: max(0, n - k)] += words[k:] * factors[k + 1]
    short = np.flatnonzero((counts > 0) & (counts < size))
    for i in short:
        own = words[bounds[i]: bounds[i + 1]]
        total[bounds[i]] = (own * factors[1: len(own) + 1]).sum(dtype=np.uint64) + np.uint64(len(own))
    keep = np.arange(n) - np.repeat(bounds[:-1], counts) < np.repeat(made, counts)
    return mix(total[keep]), np.concatenate([[0], np.cumsum(made)])
