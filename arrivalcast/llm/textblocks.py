"""Vectorised access to text columns inside Arrow tasks.

An Arrow string column is one UTF-8 buffer plus offsets.  The helpers here
work on that buffer directly, a few megabytes at a time, so that a task's
memory follows the slice (or the longest single text), not its partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
SIGNS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_LETTERS = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def sample_texts(labelled: DataFrame, label: str, max_texts: int) -> pa.Table:
    """At most ``max_texts`` distinct pairs of ``text`` and ``label``, those with the smallest hashes of the text.

    The sample does not depend on partitioning or on how often a text occurs.
    """
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30))
    distinct = labelled.select(F.xxhash64("text"), label).distinct().count()
    share = min(1.0, (1.2 * max_texts + 100) / max(1, distinct))  # a little more than needed, so that few are sorted
    return (labelled.select("text", label).where(place < int(share * (1 << 30))).distinct()
            .orderBy(place, F.xxhash64("text"), label).limit(max_texts).toArrow())


def text_slices(column: pa.Array | pa.ChunkedArray,
                max_bytes: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string or binary column into runs of rows of about ``max_bytes``.

    Yields (first row, end row, bytes, offsets); nulls are empty texts, and a
    text longer than ``max_bytes`` gets a slice of its own.
    """
    for part, base in _chunks(column):
        raw = part.cast(pa.large_binary()).fill_null(b"")
        buffers = raw.buffers()
        bounds = np.frombuffer(buffers[1], np.int64)[raw.offset:raw.offset + len(raw) + 1]
        data = np.frombuffer(buffers[2], np.uint8) if buffers[2] else np.zeros(0, np.uint8)
        row = 0
        while row < len(raw):
            end = int(np.searchsorted(bounds, bounds[row] + max_bytes, side="right")) - 1
            end = min(max(end, row + 1), len(raw))
            yield (base + row, base + end, data[bounds[row]:bounds[end]],
                   bounds[row:end + 1] - bounds[row])
            row = end


def _chunks(column) -> Iterator[tuple[pa.Array, int]]:
    base = 0
    for part in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        yield part, base
        base += len(part)


def word_spans(data: np.ndarray, offsets: np.ndarray,
               breaks: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of bytes that are no ``breaks``, and each text's first word.

    Words never cross texts.  The third array has one entry more than there
    are texts, so text i has words ``first[i]:first[i + 1]``.
    """
    solid = ~breaks[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    before = cut[:-1].copy()
    before[1:] |= ~solid[:-1]
    after = cut[1:].copy()
    after[:-1] |= ~solid[1:]
    starts = np.flatnonzero(solid & before)
    ends = np.flatnonzero(solid & after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def running_total(values: np.ndarray, dtype=np.int64) -> np.ndarray:
    """Prefix sums with a leading zero: the sum over a:b is ``total[b] - total[a]``."""
    total = np.zeros(len(values) + 1, dtype)
    np.cumsum(values, dtype=dtype, out=total[1:])
    return total


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, 1 << 16), base, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        _powers[base] = table
    return table[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so it adds no collisions)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes, the same wherever the span stands."""
    total = running_total(_LETTERS[data] * _power_table(_BASE, len(data)), np.uint64)
    value = (total[ends] - total[starts]) * _power_table(_INVERSE, len(data) + 1)[starts]
    return mix(value + (ends - starts).astype(np.uint64))


def lockstep(first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Walk many sequences at once, one element of each per step.

    ``first`` holds where each sequence begins, with the end appended.  Each
    step yields the sequences that still have an element, longest first, and
    the positions of those elements.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    begin, longest = first[:-1][order], int(lengths.max(initial=0))
    alive = len(order) - np.searchsorted(np.sort(lengths), np.arange(longest), side="right")
    for step, n in enumerate(alive.tolist()):
        yield order[:n], begin[:n] + step
