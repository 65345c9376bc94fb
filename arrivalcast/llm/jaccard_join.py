"""Similarity join of texts on the Jaccard index of their word n-grams.

The overlaps of all texts are a sparse matrix, the product of the incidence
of texts by n-grams with its transpose.  Only its entries above a bound that
follows from the sizes of both sets matter.  So each text enters the product
with just enough of its rarest n-grams for that bound, partial overlaps are
summed, and pairs below the bound are dropped before any whole set is compared.

Each set also carries the parities of its n-grams over a few hundred bits.  Two
sets differ in at least as many n-grams as their parities do in bits, so most
pairs that differ too much are dropped inside the product already.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrivalcast.llm.components import connected_components
from arrivalcast.llm.tables import WorkTables
from arrivalcast.llm.textblocks import LOWER, mix, span_hashes, text_slices, word_spans
from arrivalcast.session import bounded_broadcast

SLICE_BYTES = 1 << 17
COUNTERS = 1 << 20
LEADERS = 4
HOT_GRAMS = 1 << 17
PARITY_WORDS = ["w0", "w1", "w2", "w3"]
_BLOCK = 1 << 14


def _grams(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word n-grams of the texts in order, and each text's first one.

    A text with fewer words has its whole sequence as one n-gram.
    """
    low = LOWER[data]
    starts, ends, first = word_spans(low, offsets)
    words = span_hashes(low, starts, ends)
    count = np.diff(first)
    size = np.where(count >= n, count - n + 1, (count > 0).astype(np.int64))
    begin = np.concatenate([[0], np.cumsum(size)])
    owner = np.repeat(np.arange(len(count)), size)
    at = first[:-1][owner] + np.arange(begin[-1]) - begin[:-1][owner]
    left = first[1:][owner] - at
    value = np.zeros(len(at), np.uint64)
    for k in range(n):
        has = left > k
        value[has] = mix(value[has] * np.uint64(0x9E3779B97F4A7C15) + words[at[has] + k] + np.uint64(k))
    return value, begin


def _count_grams(texts: DataFrame, n: int) -> np.ndarray:
    """Occurrences of n-grams over all texts, in a fixed number of shared counters."""

    def count(batches):
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0), SLICE_BYTES):
                grams, _ = _grams(data, offsets, n)
                total += np.bincount((grams >> np.uint64(44)).astype(np.int64), minlength=COUNTERS)
        for block in range(0, COUNTERS, _BLOCK):
            yield pa.RecordBatch.from_arrays(
                [pa.array([block], pa.int32()), pa.array([total[block:block + _BLOCK].tolist()], pa.list_(pa.int64()))],
                names=["block", "counts"])

    def add(group: pa.Table) -> pa.Table:
        rows = group["counts"].combine_chunks().flatten().to_numpy().reshape(-1, _BLOCK).sum(0)
        return pa.table({"block": group["block"][:1], "counts": pa.array([rows.tolist()], pa.list_(pa.int64()))})

    schema = "block int, counts array<bigint>"
    parts = texts.mapInArrow(count, schema).groupBy("block").applyInArrow(add, schema).toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    for block, values in zip(parts["block"].to_pylist(), parts["counts"]):
        counts[block:block + _BLOCK] = values.values.to_numpy()
    return counts


def _ranked_sets(data, offsets, n, rarity):
    """Each text's distinct n-grams, rare ones first if counts are given: an order that all texts share."""
    grams, begin = _grams(data, offsets, n)
    ranked = grams & np.uint64((1 << 58) - 1)
    if rarity is not None:
        ranked |= rarity[(grams >> np.uint64(44)).astype(np.int64)].astype(np.uint64) << np.uint64(58)
    return [np.unique(ranked[a:b]) for a, b in zip(begin[:-1].tolist(), begin[1:].tolist())]


def _parities(sets: list[np.ndarray]) -> pa.StructArray:
    """For each bit of ``PARITY_WORDS``, whether an odd number of the set's members falls on it."""
    bits = 64 * len(PARITY_WORDS)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    place = (mix(np.concatenate([*sets, np.zeros(0, np.uint64)])) % np.uint64(bits)).astype(np.int64)
    odd = np.bincount(owner * bits + place, minlength=bits * len(sets)) & 1
    packed = np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(len(sets), -1)
    return pa.StructArray.from_arrays([pa.array(word) for word in packed.T], names=PARITY_WORDS)


def similar_texts(texts: DataFrame, key: str, text: str, n: int = 3,
                  min_percent: int = 90) -> DataFrame:
    """Group texts whose n-gram sets have a Jaccard index of ``min_percent`` % or more.

    Words are runs of non-space bytes with A-Z in lower case.  Returns one row
    for each distinct ``key``: the key, ``n_grams`` (of its largest set, if
    several rows share it) and ``component``, the smallest key reachable over
    links.  Null and blank texts have no n-grams and link with nothing; rows
    with a null key are left out.
    """
    docs = texts.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    counts = _count_grams(docs.select("text"), n)
    rarity = np.log2(np.maximum(counts, 1)).astype(np.uint8)
    work = WorkTables(texts.sparkSession, "similar-texts")

    def describe(batches):
        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch.column(2), SLICE_BYTES):
                sets = _ranked_sets(data, offsets, n, rarity)
                size = np.array([len(s) for s in sets], np.int32)
                need = -(-size.astype(np.int64) * min_percent // 100)  # overlap with any text that links
                share = 1 + size // 50  # how many of the rarest are then shared at least
                rare = [s[:a - b + c].view(np.int64) for s, a, b, c in zip(sets, size, need, share)]
                ends = np.concatenate([[0], np.cumsum([len(r) for r in rare])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), batch.column(1).slice(lo, hi - lo), pa.array(size),
                     pa.array([int(np.bitwise_xor.reduce(mix(s))) - (1 << 63) for s in sets], pa.int64()),
                     pa.array([int(np.add.reduce(mix(s ^ np.uint64(77)))) - (1 << 63) for s in sets], pa.int64()),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*rare, np.zeros(0, np.int64)]))),
                     _parities(sets)],
                    names=["row", "doc", "n_grams", "digest_a", "digest_b", "rare", "parity"])

    sets = work.save(docs.select(F.monotonically_increasing_id().alias("row"), "doc", "text").mapInArrow(
        describe, "row bigint, doc bigint, n_grams int, digest_a bigint, digest_b bigint, rare array<bigint>, "
        f"parity struct<{', '.join(f'{word}: bigint' for word in PARITY_WORDS)}>"))
    same = ["n_grams", "digest_a", "digest_b"]
    classes = work.save(sets.where("n_grams > 0").groupBy(*same).agg(F.min(F.struct("doc", "row")).alias("head")))
    members = sets.select("doc", *same).join(classes, same, "left").select(
        "doc", "n_grams", F.coalesce("head.doc", "doc").alias("head"))
    heads = sets.join(classes.select("head.row"), "row", "left_semi")
    parity = heads.select("doc", "parity")
    shared = work.save(_shared_postings(heads.select("doc", "n_grams", F.explode("rare").alias("gram")), counts))

    # Most texts of a group link to its first one, and most others to one of a few
    # drawn at random.  Once these links are known, only pairs across what they
    # connect are left to look at, and all of those are.
    stars = (shared.where("doc <> first").groupBy("doc", "n_grams", "first", "first_size")
             .agg(F.count("*").alias("common")).where(_enough("n_grams", "first_size", slack=2))
             .join(parity, "doc").join(parity.select(F.col("doc").alias("first"), F.col("parity").alias("other")), "first")
             .where(_near("n_grams", "parity", "first_size", "other", min_percent))
             .select(F.col("first").alias("a"), F.col("doc").alias("b")).distinct())
    links = _verify(docs, stars, n, min_percent, work)
    mixed = work.save(_mixed_postings(shared, parity, links))
    leaders = mixed.groupBy("gram").agg(F.array(*(
        F.min(F.struct(F.xxhash64("doc", F.lit(turn)).alias("draw"), "doc", "n_grams", "parity", "group"))
        for turn in range(LEADERS))).alias("leaders")).select("gram", F.explode("leaders").alias("leader"))
    drawn = (mixed.join(leaders, "gram").where(F.col("group") != F.col("leader.group"))
             .where(_near("n_grams", "parity", "leader.n_grams", "leader.parity", min_percent))
             .select("doc", "n_grams", F.col("leader.doc").alias("first"), F.col("leader.n_grams").alias("first_size"))
             .groupBy("doc", "n_grams", "first", "first_size").agg(F.count("*").alias("common"))
             .where(_enough("n_grams", "first_size", slack=2))
             .select(F.least("first", "doc").alias("a"), F.greatest("first", "doc").alias("b")).distinct())
    links = links.union(_verify(docs, drawn, n, min_percent, work))
    work.drop(mixed)
    mixed = work.save(_mixed_postings(shared, parity, links))
    other = mixed.select("gram", F.col("doc").alias("b"), F.col("n_grams").alias("size_b"),
                         F.col("parity").alias("parity_b"), F.col("group").alias("group_b"))
    across = (mixed.join(other, "gram").where(
        (F.col("group") != F.col("group_b")) & (F.col("doc") < F.col("b"))
        & _near("n_grams", "parity", "size_b", "parity_b", min_percent))
        .groupBy(F.col("doc").alias("a"), "b", "n_grams", "size_b").agg(F.count("*").alias("common"))
        .where(_enough("n_grams", "size_b")))
    more = _verify(docs, across.select("a", "b"), n, min_percent, work)
    work.drop(mixed, shared)
    same_key = members.where("doc <> head").select(F.col("head").alias("a"), F.col("doc").alias("b"))
    groups = connected_components(links.union(more).union(same_key))
    return (members.groupBy("doc").agg(F.max("n_grams").cast("long").alias("n_grams"))
            .join(groups.withColumnRenamed("node", "doc"), "doc", "left")
            .select(F.col("doc").alias(key), "n_grams", F.coalesce("component", "doc").alias("component")))


def _shared_postings(postings: DataFrame, counts: np.ndarray) -> DataFrame:
    """The postings (gram, doc, n_grams) of n-grams that several texts have, with the first text of each.

    The top bits of an n-gram tell how frequent it may be.  Those of a frequent
    one are dealt over several tasks, each with a first text of its own.
    """
    usual = int(np.log2(max(HOT_GRAMS, 8 * counts.mean())))
    deals = F.expr(f"shiftleft(1, greatest(int(shiftrightunsigned(gram, 58)) - {usual}, 0))")
    order = Window.partitionBy("gram", "deal").orderBy("doc")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (postings.withColumn("deals", deals).withColumn("deal", F.pmod(F.xxhash64("doc"), "deals"))
            .select("gram", "doc", "n_grams", "deals", F.first(F.struct("doc", "n_grams")).over(so_far).alias("head"),
                    F.lead("doc").over(order).alias("next"))
            .where("doc <> head.doc or next is not null or deals > 1")
            .select("gram", "doc", "n_grams", F.col("head.doc").alias("first"), F.col("head.n_grams").alias("first_size")))


def _mixed_postings(shared: DataFrame, parity: DataFrame, links: DataFrame) -> DataFrame:
    """The n-grams of texts that no links connect yet, with the group and parities of each text."""
    known = connected_components(links).withColumnRenamed("node", "doc")
    grouped = shared.join(known, "doc", "left").select(
        "gram", "doc", "n_grams", F.coalesce("component", "doc").alias("group"))
    apart = grouped.groupBy("gram").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    return grouped.join(apart.select("gram"), "gram").join(parity, "doc")


def _near(size: str, parity: str, other_size: str, other_parity: str, min_percent: int) -> Column:
    """Whether the sizes and parities of two sets leave room for a link.

    Linked sets of A and B members differ in (A + B) * (100 - p) / (100 + p) at most.
    """
    sizes = F.least(size, other_size) * 100 >= F.greatest(size, other_size) * min_percent
    apart = sum(F.bit_count(F.col(f"{parity}.{word}").bitwiseXOR(F.col(f"{other_parity}.{word}")))
                for word in PARITY_WORDS)
    return sizes & (apart * (100 + min_percent) <= (F.col(size) + F.col(other_size)) * (100 - min_percent))


def _enough(size: str, other: str, slack: int = 1) -> Column:
    """Whether ``common`` rare n-grams allow two sets of these sizes to link.

    A shorter list of rare n-grams is what both are sure to share; ``slack``
    above 1 asks for a part of it.
    """
    return F.col("common") * slack >= 1 + F.floor(F.least(size, other) / 50)


def _verify(docs: DataFrame, pairs: DataFrame, n: int, min_percent: int, work: WorkTables) -> DataFrame:
    """The pairs of texts whose whole n-gram sets are similar enough.

    Only texts that occur in a pair are moved.
    """
    def compare(batches):
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            right = text_slices(batch.column(3), SLICE_BYTES)
            b_sets = (s for _, _, data, offsets in right for s in _ranked_sets(data, offsets, n, None))
            left = text_slices(batch.column(2), SLICE_BYTES)
            a_sets = (s for _, _, data, offsets in left for s in _ranked_sets(data, offsets, n, None))
            for i, (a, b) in enumerate(zip(a_sets, b_sets)):
                both = np.concatenate([a, b])
                both.sort()
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                keep[i] = 100 * common >= min_percent * (len(both) - common) > 0
            yield pa.RecordBatch.from_arrays([c.filter(pa.array(keep)) for c in batch.columns[:2]], names=["a", "b"])

    pairs = work.save(pairs)
    asked = pairs.select(F.col("a").alias("doc")).union(pairs.select("b")).distinct()
    texts = docs.join(bounded_broadcast(asked), "doc", "left_semi")
    left = texts.select(F.col("doc").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc").alias("b"), F.col("text").alias("text_b"))
    similar = work.save(pairs.join(right, "b").join(left, "a").select("a", "b", "text_a", "text_b")
                        .mapInArrow(compare, "a bigint, b bigint"))
    work.drop(pairs)
    return similar
