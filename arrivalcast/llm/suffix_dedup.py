"""Removal of passages that an earlier document has too, by suffix intervals.

Texts are cut into overlapping segments at content-defined anchors, so that
equal passages give equal segments wherever they stand.  Segments whose anchor
more than one text has meet in buckets.  A bucket sorts the suffixes of its
distinct segments into a Burrows-Wheeler transform, and breadth-first backward
extension finds where neighbouring suffixes part: after 0 bytes, after 1, and
so on, up to the minimum length.  What has not parted by then is one passage.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrivalcast.llm.textblocks import running_total, span_hashes, text_slices

SLICE_BYTES = 1 << 15  # what a slice's numbers take stays in a core's cache
BLOCK_BYTES = 8 << 20
_GRAM = 16
_LAST = (1 << 63) - 1
_BYTES = np.random.default_rng(3).integers(0, 1 << 63, 256, dtype=np.uint64)


def anchor_runs(data: np.ndarray, offsets: np.ndarray, length: int):
    """Runs of passages (``length`` bytes within one text) that share an anchor.

    The anchor of a passage is the smallest hash of the 16 bytes at any of its
    positions.  Returns the anchors and the first and end start of each run.
    """
    n, width = len(data), length - _GRAM + 1
    if n < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams = _BYTES[data]
    for step, factor in ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F), (4, 0x165667B19E3779F9), (8, 0xD6E8FEB86659FD93)):
        ahead = grams[step:]
        grams = grams[:-step] * np.uint64(factor)
        grams += ahead
    grams ^= grams >> np.uint64(32)
    grams *= np.uint64(0x94D049BB133111EB)
    low, span = grams, 1
    while span < width:  # minima over 2, 4, 8 … positions, and at last over ``width``
        step = min(span, width - span)
        low = np.minimum(low[:-step], low[step:])
        span += step
    count = n - length + 1
    inside = np.ones(count, bool)
    for end in offsets[1:-1].tolist():
        inside[max(0, end - length + 1):end] = False
    turn = np.ones(count + 1, bool)
    turn[1:-1] = low[1:] != low[:-1]
    turn[1:-1] |= ~inside[1:] | ~inside[:-1]
    begin = np.flatnonzero(inside & turn[:-1])
    end = np.flatnonzero(inside & turn[1:]) + 1
    return low[begin], begin, end


def suffix_intervals(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of a circular text and number their intervals.

    Suffixes with ``length`` common bytes share an interval.  Returns the
    suffixes in order and the interval of each.
    """
    n = len(text)
    ring = np.concatenate([text, np.resize(text, 8)])
    first = np.ndarray((n,), ">u8", ring.tobytes(), strides=(1,)).astype(np.uint64)
    order = np.argsort(first)
    new = np.ones(n + 1, bool)  # a row that begins a group of suffixes not yet told apart
    new[1:-1] = np.diff(first[order]) != 0
    rows, rank, span = np.arange(n), np.zeros(n, np.uint32), 8
    rank[order] = np.maximum.accumulate(np.where(new[:-1], rows, 0))
    while span < length:
        rows = rows[~(new[rows] & new[rows + 1])]
        if not len(rows):
            break
        suffix = order[rows]
        pair = rank[suffix].astype(np.uint64) << np.uint64(32) | rank[(suffix + span) % n]
        turn = np.argsort(pair)
        suffix, pair = suffix[turn], pair[turn]
        order[rows] = suffix
        new[rows[1:]] |= pair[1:] != pair[:-1]
        rank[suffix] = np.maximum.accumulate(np.where(new[rows], rows, 0))
        span *= 2
    # Backward extension: rows of the transform with the same byte, taken in order,
    # are neighbours again one byte further to the left.
    before = text[order - 1]
    lf = np.argsort(before, kind="stable")  # lf[t] is the row that extends to row t
    parted = np.zeros(n, bool)
    first = before[lf]
    parted[0] = True
    parted[1:] = first[1:] != first[:-1]
    lf = lf.astype(np.int32)
    target = np.flatnonzero(~parted).astype(np.int32)
    upper, lower = lf[target - 1], lf[target]
    for _ in range(1, length):
        total = np.cumsum(parted, dtype=np.int32)
        apart = total[lower] > total[upper]
        if not apart.any():
            break
        parted[target[apart]] = True
        target, upper, lower = target[~apart], upper[~apart], lower[~apart]
    return order, np.cumsum(parted) - 1


def _rows(columns: dict[str, list], schema: pa.Schema) -> pa.Table:
    return pa.table([pa.array(columns[f.name], f.type) for f in schema], schema=schema)


def _in_buckets(anchors: np.ndarray, buckets: int) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """An order of the anchors by bucket, and each bucket with its range in that order."""
    bucket = (anchors % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    edges = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1))
    return order, [(int(bucket[order[a]]), int(a), int(b)) for a, b in zip(edges[:-1], edges[1:])]


def remove_repeated_passages(texts: DataFrame, key: str, text: str, length: int = 50,
                             block_bytes: int = BLOCK_BYTES, whole_characters: bool = False) -> DataFrame:
    """Cut out every byte of a ``length``-byte passage that starts in a text with a smaller key too.

    Texts are UTF-8 bytes and nulls are empty.  Passages are judged on the
    input and may overlap; rows with equal keys do not count against each
    other, and null keys count as the largest.  Returns all other columns
    with ``kept`` (the remaining bytes), n_bytes, n_removed and n_spans.
    With ``whole_characters``, a character of which a byte remains is kept whole.
    Text moves by blocks of about ``block_bytes``, the memory a task needs.
    """
    if length < _GRAM:
        raise ValueError(f"passages must have at least {_GRAM} bytes")
    others = [F.col(f"`{c}`") for c in texts.columns if c != text]
    total = texts.agg(F.sum(F.octet_length(F.col(text)))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_bytes))
    buckets = 4 * blocks  # sorting suffixes takes about a hundred bytes of memory for each
    docs = texts.select(
        F.struct(*others).alias("keep"), F.coalesce(F.col(key).cast("long"), F.lit(_LAST)).alias("doc"),
        F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("body"),
        F.pmod(F.xxhash64(key, F.length(text)), F.lit(blocks)).cast("int").alias("block"))

    anchor_schema = pa.schema([("bucket", pa.int32()), ("block", pa.int32()),
                               ("single", pa.binary()), ("several", pa.binary())])

    def list_anchors(group: pa.Table) -> pa.Table:
        found, owner = [], []
        keys = group["doc"].to_numpy()
        for lo, _, data, offsets in text_slices(group["body"], SLICE_BYTES):
            anchors, begin, _ = anchor_runs(data, offsets, length)
            found.append(anchors)
            owner.append(keys[lo + np.searchsorted(offsets, begin, side="right") - 1])
        anchors, owner = np.concatenate(found), np.concatenate(owner)
        order = np.argsort(anchors, kind="stable")
        anchors, owner = anchors[order], owner[order]
        start = np.flatnonzero(np.diff(anchors, prepend=anchors[:1] + np.uint64(1)))
        several = np.zeros(len(start), bool)
        if len(start):
            several = np.minimum.reduceat(owner, start) != np.maximum.reduceat(owner, start)
        distinct, block = anchors[start], group["block"][0].as_py()
        order, ranges = _in_buckets(distinct, buckets)
        distinct, several = _short(distinct[order]), several[order]
        return _rows({"bucket": [r[0] for r in ranges], "block": [block] * len(ranges),
                      "single": [distinct[a:b][~several[a:b]].tobytes() for _, a, b in ranges],
                      "several": [distinct[a:b][several[a:b]].tobytes() for _, a, b in ranges]}, anchor_schema)

    shared_schema = pa.schema([("block", pa.int32()), ("anchors", pa.binary())])

    def share_anchors(group: pa.Table) -> pa.Table:
        single = [np.frombuffer(b, np.uint32) for b in group["single"].to_pylist()]
        several = [np.frombuffer(b, np.uint32) for b in group["several"].to_pylist()]
        seen = np.sort(np.concatenate(single + several))
        shared = np.unique(np.concatenate([seen[1:][seen[1:] == seen[:-1]], *several]))
        own = [np.concatenate([s[_among(s, shared)], t]).tobytes() for s, t in zip(single, several)]
        return _rows({"block": group["block"].to_pylist(), "anchors": own}, shared_schema)

    segment_schema = pa.schema([("bucket", pa.int32()), ("block", pa.int32()), ("names", pa.binary()),
                                ("sizes", pa.binary()), ("first", pa.binary()), ("several", pa.binary()),
                                ("bytes", pa.binary())])

    def cut_segments(group: pa.Table, reply: pa.Table) -> pa.Table:
        shared = np.sort(np.frombuffer(b"".join(reply["anchors"].to_pylist()), np.uint32))
        parts = ([], [], [], [], [])
        keys = group["doc"].to_numpy()
        for lo, _, data, offsets in text_slices(group["body"] if len(shared) else group["body"][:0], SLICE_BYTES):
            anchors, begin, end = anchor_runs(data, offsets, length)
            use = _among(_short(anchors), shared)
            anchors, begin, end = anchors[use], begin[use], end[use] + length - 1
            owner = keys[lo + np.searchsorted(offsets, begin, side="right") - 1]
            names = span_hashes(data, begin, end)
            _, at, same = np.unique(names, return_index=True, return_inverse=True)
            low, high = owner[at].copy(), owner[at].copy()
            np.minimum.at(low, same, owner)
            np.maximum.at(high, same, owner)
            raw = data.tobytes()
            body = [raw[a:b] for a, b in zip(begin[at].tolist(), end[at].tolist())]
            for part, values in zip(parts, (anchors[at], names[at], low, high, np.array(body, object))):
                part.append(values)
        if not parts[0]:
            return _rows({f.name: [] for f in segment_schema}, segment_schema)
        anchors, names, low, high, body = (np.concatenate(p) for p in parts)
        order, ranges = _in_buckets(anchors, buckets)
        names, low, high, body = names[order], low[order], high[order], body[order]
        sizes = np.array([len(b) for b in body], np.int32)
        return _rows({"bucket": [r[0] for r in ranges],
                      "block": [group["block"][0].as_py()] * len(ranges),
                      **{c: [v[a:b].tobytes() for _, a, b in ranges]
                         for c, v in (("names", names), ("sizes", sizes), ("first", low), ("several", low != high))},
                      "bytes": [b"".join(body[a:b]) for _, a, b in ranges]}, segment_schema)

    passage_schema = pa.schema([("block", pa.int32()), ("names", pa.binary()), ("begin", pa.binary()),
                                ("end", pa.binary()), ("earliest", pa.binary())])

    def match_segments(group: pa.Table) -> pa.Table:
        read = lambda c, t: [np.frombuffer(b, t) for b in group[c].to_pylist()]
        per_row = read("names", np.uint64)
        names, sizes = np.concatenate(per_row), np.concatenate(read("sizes", np.int32)).astype(np.int64)
        low, several = np.concatenate(read("first", np.int64)), np.concatenate(read("several", bool))
        data, begin = np.concatenate(read("bytes", np.uint8)), running_total(sizes)
        _, at, same = np.unique(names, return_index=True, return_inverse=True)
        first = np.full(len(at), _LAST)
        np.minimum.at(first, same, low)
        size = sizes[at]
        base = running_total(size)
        text = data[np.repeat(begin[at] - base[:-1], size) + np.arange(base[-1])]
        order, interval = suffix_intervals(text, length)
        segment = np.repeat(np.arange(len(at)), size)
        starts = np.arange(len(text)) <= base[1:][segment] - length  # the others are context
        owner = np.where(starts, first[segment], _LAST)[order]
        earliest = np.zeros(len(text), np.int64)
        earliest[order] = np.minimum.reduceat(owner, np.flatnonzero(np.diff(interval, prepend=-1)))[interval]
        turn = starts.copy()
        turn[1:] &= (earliest[1:] != earliest[:-1]) | (segment[1:] != segment[:-1])
        runs = np.flatnonzero(turn)
        past = np.append(runs[1:], len(text))
        past = np.minimum(past, base[1:][segment[runs]] - length + 1)
        run_of = np.searchsorted(segment[runs], np.arange(len(at) + 1))
        out = {f.name: [] for f in passage_schema}
        edge = running_total(np.array([len(r) for r in per_row]))
        for i, block in enumerate(group["block"].to_pylist()):
            own = same[edge[i]:edge[i + 1]]
            count = run_of[own + 1] - run_of[own]
            row = np.repeat(np.arange(len(own)), count)
            run = run_of[own][row] + np.arange(len(row)) - running_total(count)[:-1][row]
            use = (earliest[runs[run]] < low[edge[i]:edge[i + 1]][row]) | several[edge[i]:edge[i + 1]][row]
            row, run = row[use], run[use]
            shift = base[:-1][segment[runs[run]]]
            for name, values in (("names", per_row[i][row]), ("begin", (runs[run] - shift).astype(np.int32)),
                                 ("end", (past[run] - shift).astype(np.int32)), ("earliest", earliest[runs[run]])):
                out[name].append(values.tobytes())
            out["block"].append(block)
        return _rows(out, passage_schema)

    kept_schema = docs.select("keep").schema.add("kept", "binary").add("n_bytes", "long").add(
        "n_removed", "long").add("n_spans", "long")

    def cut_passages(group: pa.Table, reply: pa.Table) -> pa.Table:
        read = lambda c, t: np.frombuffer(b"".join(reply[c].to_pylist()), t)
        names, first, past, earliest = (read("names", np.uint64), read("begin", np.int32),
                                        read("end", np.int32), read("earliest", np.int64))
        order = np.argsort(names, kind="stable")
        names, first, past, earliest = names[order], first[order], past[order], earliest[order]
        keys, kept, counts = group["doc"].to_numpy(), [], []
        for lo, hi, data, offsets in text_slices(group["body"], SLICE_BYTES):
            _, begin, end = anchor_runs(data, offsets, length) if len(names) else (None, *np.zeros((2, 0), int))
            own = span_hashes(data, begin, end + length - 1)
            a, b = np.searchsorted(names, own), np.searchsorted(names, own, side="right")
            row = np.repeat(np.arange(len(own)), b - a)
            hit = a[row] + np.arange(len(row)) - running_total(b - a)[:-1][row]
            owner = keys[lo + np.searchsorted(offsets, begin[row], side="right") - 1]
            use = earliest[hit] < owner
            row, hit = row[use], hit[use]
            depth = np.bincount(begin[row] + first[hit], minlength=len(data) + 1)
            depth -= np.bincount(begin[row] + past[hit] + length - 1, minlength=len(data) + 1)
            gone = np.cumsum(depth)[:-1] > 0
            if whole_characters and len(data):
                head = (data & 0xC0) != 0x80
                head[offsets[:-1][np.diff(offsets) > 0]] = True
                head = np.flatnonzero(head)
                gone = np.repeat(np.logical_and.reduceat(gone, head), np.diff(head, append=len(data)))
            edge = gone.copy()
            edge[1:] &= ~gone[:-1]
            edge[offsets[:-1][np.diff(offsets) > 0]] = gone[offsets[:-1][np.diff(offsets) > 0]]
            removed, spans, left = running_total(gone), running_total(edge), data[~gone].tobytes()
            size, removed, spans = np.diff(offsets), removed[offsets], spans[offsets]
            place = offsets - removed
            kept += [left[x:y] for x, y in zip(place[:-1].tolist(), place[1:].tolist())]
            counts.append(np.stack([size, np.diff(removed), np.diff(spans)]))
        size, removed, spans = np.concatenate(counts, 1) if counts else np.zeros((3, 0), np.int64)
        return pa.table({"keep": group["keep"], "kept": pa.array(kept, pa.binary()), "n_bytes": size,
                         "n_removed": removed, "n_spans": spans})

    ddl = "block int, names binary, begin binary, end binary, earliest binary"
    anchors = docs.groupBy("block").applyInArrow(list_anchors, "bucket int, block int, single binary, several binary")
    shared = anchors.groupBy("bucket").applyInArrow(share_anchors, "block int, anchors binary")
    segments = docs.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(
        cut_segments, "bucket int, block int, names binary, sizes binary, first binary, several binary, bytes binary")
    passages = segments.groupBy("bucket").applyInArrow(match_segments, ddl)
    out = docs.groupBy("block").cogroup(passages.groupBy("block")).applyInArrow(cut_passages, kept_schema)
    names = [c for c in texts.columns if c != text]
    return out.select(*(F.col("keep").getField(c).alias(c) for c in names), "kept", "n_bytes", "n_removed", "n_spans")


def _short(anchors: np.ndarray) -> np.ndarray:
    """Half of each hash: enough to rule out anchors of one text, as a chance match only adds work."""
    return (anchors >> np.uint64(32)).astype(np.uint32)


def _among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values occur in a sorted array."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values
