"""Word phrases that occur together more often than their parts would, by prefix-free parsing.

Texts are cut into chunks wherever a word's hash says so, which gives equal
passages equal chunks wherever they stand.  A chunk also holds the first words
of the next one, so that no phrase is lost between two; a phrase belongs to the
chunk that holds its first word.  The distinct chunks form a dictionary with
their frequencies, and phrases are counted inside the dictionary only, each with
the frequency of its chunk.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrivalcast.llm.tables import WorkTables
from arrivalcast.llm.textblocks import LOWER, mix, running_total, span_hashes, text_slices, word_spans

CUT = 16  # one word in so many begins a chunk
SLICE_BYTES = 1 << 20
FLUSH_BYTES = 4 << 20
BUCKET_BYTES = 16 << 20
DEALS = 64  # parts of one language that are ranked on their own first
_MARKS = np.zeros(256, bool)
_MARKS[[*b".,;:!?", 10, 11, 12, 13]] = True
_BREAKS = _MARKS.copy()
_BREAKS[[9, 32]] = True


def _spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of spans one after another, and where each begins (with the end appended)."""
    size = end - start
    edge = running_total(size)
    return data[np.repeat(start - edge[:-1], size) + np.arange(edge[-1])], edge


def _strings(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    body, edge = _spans(data, start, end)
    return pa.Array.from_buffers(pa.large_string(), len(start), [None, pa.py_buffer(edge), pa.py_buffer(body)]).cast(
        pa.string())


def _totals(names: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each distinct name the place of one that bears it, and the sum of its counts."""
    order = np.argsort(names)
    begin = np.flatnonzero(np.diff(names[order], prepend=names[order[:1]] + np.uint64(1)))
    return order[begin], np.add.reduceat(counts[order], begin) if len(begin) else counts[:0]


def _is_cut(names: np.ndarray) -> np.ndarray:
    return names % np.uint64(CUT) == 0


def _chunks(data: np.ndarray, offsets: np.ndarray, max_words: int):
    """The chunks of texts: words joined by single blanks, each chunk's span in them and its text."""
    low = LOWER[data]
    start, end, first = word_spans(low, offsets, _BREAKS)
    size = end - start
    edge = running_total(size + 1)
    line = low[np.minimum(np.repeat(start - edge[:-1], size + 1) + np.arange(edge[-1]), len(low) - 1)]
    line[edge[1:] - 1] = 32
    marks = running_total(_MARKS[low])[start]
    piece = np.diff(marks, prepend=-1) != 0
    piece[first[:-1][np.diff(first) > 0]] = True
    begin = np.flatnonzero(piece | _is_cut(span_hashes(low, start, end)))
    until = np.append(np.flatnonzero(piece), len(start))
    piece_end = until[np.searchsorted(until, begin, side="right")]
    stop = np.minimum(np.append(begin[1:], len(start)) + max_words - 1, piece_end)
    return line, edge[begin], edge[stop] - 1, np.searchsorted(first, begin, side="right") - 1


def count_phrases(texts: DataFrame, text: str, group: str, max_words: int = 3, min_count: int = 10) -> DataFrame:
    """Occurrences of all phrases of 1 to ``max_words`` words that a group has ``min_count`` times or more.

    Words are lower-cased (A-Z) runs between blanks and tabs; phrases do not
    cross line breaks, text ends or any of ``.,;:!?``.  Null texts are empty, and
    a null ``group`` is named ``und``.  Returns lang, phrase (joined by blanks),
    words and count; the row with an empty phrase holds the count of all words.
    """
    rows = texts.select(F.coalesce(F.col(group).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, math.ceil(total / BUCKET_BYTES))

    def parse(batches):
        for batch in batches:
            code = batch.column(0).dictionary_encode()
            for lo, _, data, offsets in text_slices(batch.column(1), SLICE_BYTES):
                if not len(data):
                    continue
                line, begin, end, owner = _chunks(data, offsets, max_words)
                lang = code.indices.to_numpy()[lo + owner]
                names = mix(span_hashes(line, begin, end) + lang.astype(np.uint64))
                at, count = _totals(names, np.ones(len(names), np.int64))
                yield pa.RecordBatch.from_arrays(
                    [code.dictionary.take(pa.array(lang[at])), _strings(line, begin[at], end[at]), pa.array(count)],
                    names=["lang", "chunk", "count"])

    dictionary = rows.mapInArrow(parse, "lang string, chunk string, count long").groupBy("lang", "chunk").agg(
        F.sum("count").alias("count"))

    def deal(batches):
        for table in _gathered(batches, FLUSH_BYTES):
            for lang in pc.unique(table["lang"]).to_pylist():
                own = table.filter(pc.equal(table["lang"], lang)).combine_chunks()
                counts = own["count"].to_numpy()
                for lo, hi, data, offsets in text_slices(own["chunk"], FLUSH_BYTES):
                    yield _packed(lang, buckets, *_windows(data, offsets, counts[lo:hi], max_words))

    def add(group: pa.Table) -> pa.Table:
        parts = [_unpacked(*row) for row in zip(*(group[c].to_pylist() for c in ("items", "size", "packed")))]
        shift = running_total(np.array([len(data) for data, *_ in parts]))
        data, found = np.concatenate([part[0] for part in parts]), []
        for words in range(1, max_words + 1):
            spans = [_beginnings(*part, words) for part in parts]
            names, begin, end, counts = (np.concatenate(c) for c in zip(*(
                (names, begin + base, end + base, counts) for (names, begin, end, counts), base in zip(spans, shift))))
            if words == 1:
                found.append(pa.table({"phrase": [""], "words": [0], "count": [int(counts.sum())]}))
            at, sums = _totals(names, counts)
            at, sums = at[sums >= min_count], sums[sums >= min_count]
            found.append(pa.table({"phrase": _strings(data, begin[at], end[at]), "words": np.full(len(at), words),
                                   "count": sums}))
        out = pa.concat_tables(found)
        return out.add_column(0, "lang", pa.array([group["lang"][0].as_py()] * len(out), pa.string()))

    counted = (dictionary.mapInArrow(deal, "lang string, bucket int, items int, size int, packed binary")
               .groupBy("lang", "bucket").applyInArrow(add, "lang string, phrase string, words long, count long"))
    every = F.col("words") == 0
    return counted.where(~every).union(counted.where(every).groupBy("lang", "phrase", "words").agg(F.sum("count")))


def _gathered(batches, size: int):
    """Tables of at least ``size`` bytes from following batches, except for the last."""
    held, held_bytes = [], 0
    for batch in batches:
        held.append(batch)
        held_bytes += batch.nbytes
        if held_bytes >= size:
            yield pa.Table.from_batches(held)
            held, held_bytes = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _windows(data: np.ndarray, offsets: np.ndarray, counts: np.ndarray, max_words: int):
    """The distinct words of chunks and the longest phrase from each word on, with their counts.

    Returns the bytes, each item's span in them, its count, and the hash of its
    first two words (or of its only one), which all its beginnings of two words or more share.
    """
    start, end, first = word_spans(data, offsets, _BREAKS)
    word = span_hashes(data, start, end)
    later = np.ones(len(start), bool)
    later[first[:-1]] = False
    cut = np.append(np.flatnonzero(_is_cut(word) & later), len(start))
    stop = np.minimum(cut[np.searchsorted(cut, first[:-1])], first[1:])  # from there on, words belong to the next chunk
    owner = np.repeat(np.arange(len(stop)), np.diff(first))
    own = np.flatnonzero(np.arange(len(start)) < stop[owner])
    at, sums = _totals(word[own], counts[owner[own]])
    single = own[at]
    last = np.minimum(own + max_words, first[1:][owner[own]]) - 1
    own, last = own[last > own], last[last > own]
    at, times = _totals(span_hashes(data, start[own], end[last]), counts[owner[own]])
    own, last = own[at], last[at]
    return (data, np.concatenate([start[single], start[own]]), np.concatenate([end[single], end[last]]),
            np.concatenate([sums, times]),
            np.concatenate([word[single], span_hashes(data, start[own], end[np.minimum(own + 1, last)])]))


def _packed(lang: str, buckets: int, data, begin, end, counts, names) -> pa.RecordBatch:
    """One row for each bucket: its items' counts, sizes and bytes, compressed."""
    bucket = (names % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    body, edge = _spans(data, begin[order], end[order])
    counts, size, bucket = counts[order], np.diff(edge).astype(np.int32), bucket[order]
    rows = np.flatnonzero(np.diff(bucket, prepend=-1, append=buckets))
    raw = [counts[a:b].tobytes() + size[a:b].tobytes() + body[edge[a]:edge[b]].tobytes()
           for a, b in zip(rows[:-1].tolist(), rows[1:].tolist())]
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * len(raw), pa.string()), pa.array(bucket[rows[:-1]]), pa.array(np.diff(rows).astype(np.int32)),
         pa.array([len(r) for r in raw], pa.int32()),
         pa.array([pa.compress(r, "zstd", asbytes=True) for r in raw], pa.binary())],
        names=["lang", "bucket", "items", "size", "packed"])


def _unpacked(items: int, size: int, packed: bytes):
    """Bytes, beginnings, ends, counts and blanks of a packed row."""
    raw = np.frombuffer(pa.decompress(packed, size, "zstd", asbytes=True), np.uint8)
    data, edge = raw[12 * items:], running_total(raw[8 * items:12 * items].view(np.int32))
    return data, edge[:-1], edge[1:], raw[:8 * items].view(np.int64), np.flatnonzero(data == 32)


def _beginnings(data, begin, end, counts, blanks, words: int):
    """Hashes, spans and counts of the first ``words`` words of items; single words only count as such."""
    before = np.searchsorted(blanks, begin)
    held = np.searchsorted(blanks, end) - before + 1
    use = np.flatnonzero(held == 1 if words == 1 else held >= words)
    stop = np.where(held[use] == words, end[use], np.append(blanks, 0)[np.minimum(before[use] + words - 1, len(blanks))])
    return span_hashes(data, begin[use], stop), begin[use], stop, counts[use]


def find_collocations(texts: DataFrame, text: str, group: str, max_words: int = 3, min_count: int = 10,
                      covered_percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each group whose words attract each other most.

    A phrase of 2 words or more that occurs ``a`` times is cut in two parts that
    occur ``l`` and ``r`` times; its score is a million times ``a * a / (l * r)``,
    rounded down, at its weakest cut (the first of equal ones).  Phrases that lie
    inside a longer one with at least ``covered_percent`` % of their occurrences are left
    out.  Ranks go by score, count and phrase.  Returns lang, rank, phrase, a, l,
    r, n (all words of the group) and score; see ``count_phrases`` for the words.
    """
    work = WorkTables(texts.sparkSession, "phrases")
    counts = work.save(count_phrases(texts, text, group, max_words, min_count))
    known = counts.where("words > 0").select("lang", "phrase", F.col("count").alias("times"))
    phrases = counts.where("words > 1").select("lang", "phrase", "words", F.col("count").alias("a"))

    inside = phrases.where("words > 2").select("lang", "a", "words", F.split("phrase", " ").alias("w")).select(
        "lang", "a", F.explode(F.expr(
            "flatten(transform(sequence(2, int(words) - 1), k -> transform(sequence(1, int(words) - k + 1), "
            "i -> array_join(slice(w, i, k), ' '))))")).alias("phrase"))
    covered = inside.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    whole = phrases.join(covered, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a")))

    cuts = whole.select("lang", "phrase", "a", F.split("phrase", " ").alias("w"),
                        F.explode(F.sequence(F.lit(1), F.col("words").cast("int") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.expr("array_join(slice(w, 1, k), ' ')").alias("head"),
        F.expr("array_join(slice(w, k + 1, size(w) - k), ' ')").alias("tail"))
    parts = (cuts.join(known.select("lang", F.col("phrase").alias("head"), F.col("times").alias("l")), ["lang", "head"])
             .join(known.select("lang", F.col("phrase").alias("tail"), F.col("times").alias("r")), ["lang", "tail"]))
    exact = lambda c: F.col(c).cast("decimal(15,0)")  # products of counts may pass 64 bits
    parts = parts.withColumn("above", exact("a") * exact("a") * F.lit(1000000).cast("decimal(7,0)")).withColumn(
        "below", exact("l") * exact("r"))
    scored = parts.withColumn("score", F.expr("above div below")).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    deal = F.pmod(F.xxhash64("phrase"), F.lit(DEALS))
    short = scored.withColumn("deal", deal).withColumn("place", F.row_number().over(
        Window.partitionBy("lang", "deal").orderBy(*best))).where(F.col("place") <= top)
    ranked = short.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
    every = counts.where("words = 0").select("lang", F.col("count").alias("n"))
    return ranked.where(F.col("rank") <= top).join(F.broadcast(every), "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
