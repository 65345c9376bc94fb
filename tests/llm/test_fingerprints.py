"""Order MinHash fingerprints: equal texts, edits, moved passages and odd rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from arrivalcast.llm.fingerprints import K, SLOTS, fingerprint_likeness, fingerprint_texts


def likeness(spark, pairs: list[tuple]) -> list[float]:
    table = spark.createDataFrame([(i, *pair) for i, pair in enumerate(pairs)], "id int, one string, two string")
    found = fingerprint_texts(table, {"one": "left", "two": "right"})
    return [r[1] for r in found.select("id", fingerprint_likeness(F.col("left"), F.col("right"))).orderBy("id").collect()]


def test_likeness_follows_edits_and_order(spark):
    draw = random.Random(3)
    text = " ".join("".join(draw.choices("abcdefghij", k=5)) for _ in range(400))
    other = " ".join("".join(draw.choices("klmnopqrst", k=5)) for _ in range(400))
    half = len(text) // 2
    same, slight, third, moved, apart = likeness(spark, [
        (text, text), (text, text[:half] + "X" + text[half + 1:]), (text, text[:-len(text) // 3] + other[:len(text) // 3]),
        (text, text[half:] + text[:half]), (text, other)])
    assert same == 1 and slight > 0.9 and slight > third > 0.1 and apart < 0.1
    assert 0.2 < moved < 0.8  # the same k-mers, half of the pairs in the other order


def test_odd_texts(spark):
    assert likeness(spark, [(None, ""), ("", "a"), ("ab", "ab"), ("é" * 3, "é" * 3), ("a" * 200_000, "a" * 200_000),
                            ("a" * K, "a" * (K + 400))]) [:5] == [1, 0, 1, 1, 1]
    table = spark.createDataFrame([("x", "y")], "keep string, text string")
    found = fingerprint_texts(table, {"text": "print"})
    assert found.columns == ["keep", "print"] and len(found.first()["print"]) == 4 * SLOTS
    assert fingerprint_texts(table.limit(0), {"text": "print"}).count() == 0
