"""Fingerprints of texts whose likeness follows the edit distance, by order MinHash.

A text is the set of its k-mers (runs of ``K`` bytes), each numbered by how often
it occurred before, so that repetition counts.  A hash deals them to
``SLOTS`` slots and puts each slot in a random order.  Every slot selects its
two smallest k-mers, keeps them in the order in which the text has them, and
hashes that pair.  Two texts agree in a slot only if they share both k-mers in
the same order, so moved passages lower the likeness as edits do.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrivalcast.llm.textblocks import mix, running_total, text_slices

K = 3
SLOTS = 64
SLICE_BYTES = 1 << 20
SLICE_ROWS = 500
_TEXTS = 256  # at most so many are computed at once
_SLOT_BITS = SLOTS.bit_length() - 1
_DIGITS = 4  # of each slot, in hexadecimal; 0000 is a slot without k-mers
_PLACE = 32  # bits that hold a k-mer's place; the k-mer and its text's number stand above them
_TOP = float((1 << 64) - 2048)


def _slot_sizes(owner: np.ndarray, rank: np.ndarray, texts: int) -> np.ndarray:
    slot = owner << np.uint64(_SLOT_BITS) | rank >> np.uint64(64 - _SLOT_BITS)
    return np.bincount(slot.astype(np.int64), minlength=texts * SLOTS)


def order_minhash(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The hashed pair of each slot, one row for each of up to 256 texts in ``data``.

    A text shorter than ``K`` bytes is one k-mer, and an empty one has none.
    """
    size = np.diff(offsets)
    count = np.where(size > 0, np.maximum(size - K + 1, 1), 0)
    edge = running_total(count)
    n = int(edge[-1])
    if not n:
        return np.zeros((len(size), SLOTS), np.uint16)
    owner = np.repeat(np.arange(len(size), dtype=np.uint64), count)
    padded = np.concatenate([data, np.zeros(K, np.uint8)])
    code = np.zeros(len(data), np.uint64)
    for i in range(K):
        code = code << np.uint64(8) | padded[i:len(data) + i]
    code = code[np.arange(n) + np.repeat(offsets[:-1] - edge[:-1], count)]
    for short in range(1, K):  # what follows a short text is another one
        code[edge[:-1][size == short]] &= np.uint64((1 << 8 * K) - (1 << 8 * (K - short)))
    place = np.arange(n, dtype=np.uint64)
    both = np.sort((owner << np.uint64(8 * K) | code) << np.uint64(_PLACE) | place)  # by text and k-mer, in text order
    kmer = both >> np.uint64(_PLACE)
    begin = np.flatnonzero(np.diff(kmer, prepend=kmer[:1] + np.uint64(1)))
    number = place - np.repeat(begin, np.diff(begin, append=n)).astype(np.uint64)
    kmer &= np.uint64((1 << 8 * K) - 1)
    rank = mix(kmer << np.uint64(_PLACE) | number)

    # The smallest two of a slot are nearly always among its first 16 or so; where not, all are sorted.
    enough = (np.minimum(1.0, 16 * SLOTS / np.maximum(count, 1)) * _TOP).astype(np.uint64)
    low = rank << np.uint64(_SLOT_BITS) <= np.repeat(enough, count)
    chosen = np.flatnonzero(low)
    few = _slot_sizes(owner[chosen], rank[chosen], len(size)).reshape(-1, SLOTS).min(1) < 2
    if (few & (count > 16 * SLOTS)).any():
        chosen = np.flatnonzero(low | np.repeat(few, count))
    held = _slot_sizes(owner[chosen], rank[chosen], len(size))
    turn = np.sort(owner[chosen] << np.uint64(56) | rank[chosen] >> np.uint64(40) << np.uint64(32)
                   | np.arange(len(chosen), dtype=np.uint64))  # by text and rank; equal ranks by k-mer
    start, last = running_total(held)[:-1], len(turn) - 1
    pick = lambda i: chosen[(turn[np.minimum(i, last)] & np.uint64((1 << 32) - 1)).astype(np.int64)]
    first = pick(start)
    second = np.where(held > 1, pick(start + 1), first)
    swap = both[first] & np.uint64((1 << _PLACE) - 1) > both[second] & np.uint64((1 << _PLACE) - 1)
    left, right = kmer[np.where(swap, second, first)], kmer[np.where(swap, first, second)]
    pair = mix(left << np.uint64(32) | right << np.uint64(1) | (held > 1).astype(np.uint64)) >> np.uint64(48)
    return np.where(held > 0, np.maximum(pair, 1), 0).astype(np.uint16).reshape(-1, SLOTS)


def _fingerprints(texts: pa.Array) -> pa.Array:
    found = []
    for start in range(0, len(texts), _TEXTS):
        for _, _, data, offsets in text_slices(texts.slice(start, _TEXTS), SLICE_BYTES):
            found += [row.tobytes().hex() for row in order_minhash(data, offsets).astype(">u2")]
    return pa.array(found, pa.string())


def fingerprint_texts(rows: DataFrame, texts: dict[str, str]) -> DataFrame:
    """Replace text columns by their fingerprints; ``texts`` maps each to the name of its result.

    A fingerprint is text of ``4 * SLOTS`` hexadecimal digits.  Equal texts
    have equal ones, and nulls count as empty texts.  All other columns stay,
    whatever their names.  A text that several columns or close rows hold is
    computed once.
    """
    others = [F.col(f"`{c}`") for c in rows.columns if c not in texts]
    framed = rows.select(F.struct(F.lit(0).alias("_"), *others).alias("keep"), *(F.col(f"`{c}`") for c in texts))
    schema = framed.select("keep").schema
    for name in texts.values():
        schema = schema.add(name, "string")

    def compute(batches):
        for whole in batches:
            for start in range(0, whole.num_rows, SLICE_ROWS):
                batch = whole.slice(start, SLICE_ROWS)
                bodies = pa.concat_arrays([c.cast(pa.large_binary()).fill_null(b"") for c in batch.columns[1:]])
                distinct = bodies.dictionary_encode()
                found = _fingerprints(distinct.dictionary).take(distinct.indices)
                columns = [found.slice(i * len(batch), len(batch)) for i in range(len(texts))]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["keep", *texts.values()])

    done = framed.mapInArrow(compute, schema)
    kept = [c for c in rows.columns if c not in texts]
    return done.select(*(F.col("keep").getField(c).alias(c) for c in kept), *texts.values())


def fingerprint_likeness(left: Column, right: Column) -> Column:
    """The share of slots in which two fingerprints agree, of those that either text uses.

    1 for two empty texts; null if a fingerprint is null.
    """
    slots = F.sequence(F.lit(1), F.lit(SLOTS * _DIGITS), F.lit(_DIGITS))
    part = lambda value, at: F.substring(value, at, F.lit(_DIGITS))
    empty = "0" * _DIGITS
    same = F.size(F.filter(slots, lambda at: (part(left, at) == part(right, at)) & (part(left, at) != empty)))
    used = F.size(F.filter(slots, lambda at: (part(left, at) != empty) | (part(right, at) != empty)))
    return F.when(left.isNotNull() & right.isNotNull(), F.when(used == 0, 1.0).otherwise(same / used))
