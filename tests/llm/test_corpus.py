"""The corpus operators against brute force, round trips and held-out labels."""

from __future__ import annotations

import math
import os
import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from arrivalcast.llm import pieces
from arrivalcast.llm.chat import render_chats
from arrivalcast.llm.components import connected_components
from arrivalcast.llm.decontaminate import find_leaks, index_items
from arrivalcast.llm.jaccard_join import similar_texts
from arrivalcast.llm.language import fit_language_model, label_languages
from arrivalcast.llm.licenses import LICENSE_TEXTS, license_templates, scan_licenses
from arrivalcast.llm.neighbours import fit_index, nearest_neighbours, usable_vectors
from arrivalcast.llm.pieces import decode_pieces, encode_pieces
from arrivalcast.llm.quality import fit_line_model, score_quality
from arrivalcast.llm.sharding import assign_shards
from arrivalcast.llm.suffix_dedup import remove_repeated_passages

TEXTS = "doc_id long, text string, keep string"


def words(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghilmnorstu") for _ in range(draw.randint(2, 8))) for _ in range(n))


def odd_texts() -> list[tuple]:
    """Made-up texts: copies, near copies, shared passages, nulls, blanks and one long text."""
    base, shared = words(1, 200), words(2, 30)
    return [(5, base, "a"), (3, base, "b"), (9, base.replace(" ", "  ", 3) + " end", "c"), (1, None, "d"),
            (2, "", None), (4, " \n ", "e"), (6, f"{words(3, 40)} {shared} {words(4, 40)}", "f"),
            (7, f"{words(5, 10)}\n{shared}", "g"), (7, "x", "h"), (None, shared, "i"), (8, "a" * 300, "j"),
            (10, "a" * 200, "k"), (11, words(6, 8000), "l"), (12, "é梦 two", "m"), (13, "É梦 two", "n")]


def test_repeated_passages_match_brute_force(spark):
    rows = odd_texts()
    got = remove_repeated_passages(spark.createDataFrame(rows, TEXTS), "doc_id", "text", 50, block_bytes=4000)
    assert got.columns == ["doc_id", "keep", "kept", "n_bytes", "n_removed", "n_spans"]
    keys = [(math.inf if k is None else k, (t or "").encode(), c) for k, t, c in rows]
    earliest = {}
    for key, body, _ in keys:
        for i in range(len(body) - 49):
            earliest[body[i:i + 50]] = min(key, earliest.get(body[i:i + 50], math.inf))
    want = {}
    for key, body, keep in keys:
        gone = [False] * len(body)
        for i in range(len(body) - 49):
            if earliest[body[i:i + 50]] < key:
                gone[i:i + 50] = [True] * 50
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        want[keep] = (bytes(b for b, g in zip(body, gone) if not g), len(body), sum(gone), spans)
    assert {r.keep: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in got.collect()} == want
    assert remove_repeated_passages(spark.createDataFrame([], TEXTS), "doc_id", "text").count() == 0


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80)])
def test_similar_texts_match_brute_force(spark, n, percent):
    chain = words(7, 120).split()
    rows = [r for r in odd_texts() if r[0] is not None and r[2] != "h"]
    rows += [(100 + i, " ".join(chain[:3 * i] + [f"new{i}"] + chain[3 * i + 1:]), "") for i in range(12)]
    rows += [(200, "One two", ""), (201, "one  TWO", ""), (202, "one", "")]
    sets = {}
    for key, text, _ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = similar_texts(spark.createDataFrame(rows, TEXTS), "doc_id", "text", n, percent).collect()
    assert {r.doc_id: (r.n_grams, r.component) for r in got} == {k: (len(sets[k]), group[k]) for k in sets}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (3, 2), (3, 2)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_pieces_equal_the_public_encoder_and_decode_back(spark):
    import sentencepiece
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    draw = random.Random(4)
    texts = [t for _, t, _ in odd_texts()] + ["  two  blanks ", "tab\tline\n\nend", "<s> \0 ①", "a" * 70]
    texts += ["".join(draw.choice("abcdetghino  \n.,é梦ß01A") for _ in range(50)) for _ in range(300)]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").withColumn("tokens", F.lit("clash"))
    encoded = encode_pieces(rows, model, "text").checkpoint()
    public = sentencepiece.SentencePieceProcessor(model_file=model)
    assert {r.id: r.tokens for r in encoded.collect()} == {
        i: None if t is None else public.encode(t) for i, t in enumerate(texts)}
    assert {r.id: r.text for r in decode_pieces(encoded, model).collect()} == dict(enumerate(texts))


def test_frequent_words_stay_remembered_within_the_bound(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        transducer = pieces.compile_transducer(file.read())
    monkeypatch.setattr(pieces, "MAX_CACHED_WORDS", 40)
    transducer.words.clear()
    encoded, encode_word = [], transducer.encode_word
    monkeypatch.setattr(transducer, "encode_word", lambda word: encoded.append(word) or encode_word(word))
    for i in range(200):
        transducer.encode(f"x frequentword rare{i}")
        assert len(transducer.words) + len(getattr(transducer.words, "older", ())) <= 46
    assert encoded.count(f"{pieces.BLANK}frequentword") == 1


def test_neighbours_reach_the_recall_of_nine_tenths(spark):
    draw = random.Random(1)
    vectors = {i: [draw.gauss(0, 1) for _ in range(24)] for i in range(1500)}
    vectors |= {i: vectors[0] for i in range(2000, 2040)}
    rows = [*vectors.items(), (9000, None), (9001, [0.0] * 24), (9002, [float("nan")] * 24), (9003, [None] * 24)]
    usable = usable_vectors(spark.createDataFrame(rows, "id long, v array<double>"), "id", "v")
    index = fit_index(usable)
    got = nearest_neighbours(usable, usable.where("key % 100 = 0"), index, 10, math.ceil(0.6 * len(index.centres)))
    found = {}
    for r in got.orderBy("query", "rank").collect():
        found.setdefault(r.query, []).append((r.distance, r.key))
    hits = 0
    for query, near in found.items():
        exact = sorted((math.dist(vectors[query], v), k) for k, v in vectors.items() if k != query)[:10]
        hits += len({k for _, k in near} & {k for _, k in exact})
        assert all(abs(d - math.dist(vectors[query], vectors[k])) < 1e-9 for d, k in near)
    assert len(found) == 16 and hits >= 0.9 * 160
    assert [k for _, k in found[0]] == list(range(2000, 2010))


def test_passages_are_summed_with_one_python_worker_a_task(spark, monkeypatch):
    texts = spark.createDataFrame([(words(i, 40),) for i in range(40)], "text string").repartition(9)
    items = spark.createDataFrame([(i, words(i, 40)) for i in range(3)], "item long, text string")
    steps, collect = [], type(texts).toArrow

    def collected(frame):
        steps.append(frame._jdf.queryExecution().executedPlan().toString().count("MapInArrow"))
        return collect(frame)

    monkeypatch.setattr(type(texts), "toArrow", collected)
    assert len(index_items(texts, items, "text", "item", "text").keys) == 3
    assert max(steps) == 1


def test_leaks_are_found_and_clean_texts_left_alone(spark):
    items = [(1, words(20, 30)), (2, words(21, 25) + ". " + words(22, 6)), (3, None), (4, "...")]
    changed = items[0][1].split()
    changed[3] = changed[17] = "other"
    texts = [(1, f"{words(30, 90)} {items[0][1].upper()}! {words(31, 50)}", ""), (2, " ".join(changed), ""),
             (3, items[1][1], ""), (4, None, ""), (5, "", "")]
    texts += [(10 + i, words(40 + i, 100), "") for i in range(30)]
    got = find_leaks(spark.createDataFrame(texts, TEXTS), spark.createDataFrame(items, "item long, text string"),
                     "doc_id", "text", "item", "text")
    assert {(r.doc_id, r.item) for r in got.collect()} == {(1, 1), (2, 1), (3, 2)}


def test_shards_keep_to_the_limit(spark):
    rows = spark.createDataFrame([(i % 400, 10 + i % 7) for i in range(800)] + [(1000, 900), (1001, None)], "id long, n int")
    got = assign_shards(rows, [F.col("id")], F.col("n"), [F.col("id")], 200).toPandas()
    sizes = got.groupby("shard").n_bytes.sum()
    assert len(got) == 802 and sorted(sizes)[-1] == 900 and sorted(sizes)[-2] <= 200
    assert (got.groupby("shard").n_bytes.transform("sum") == got.shard_bytes).all()
    whole = sorted(s for s in sizes.index if "." not in s)
    assert not any(b.startswith(a) for a, b in zip(whole, whole[1:]))


def test_license_lines_and_near_misses(spark):
    texts = [(1, "intro\nReleased under the  MIT license\nend", ""), (2, "ALL RIGHTS RESERVED", ""),
             (3, "This work is licensed under the GNU General Public License, version 3.", ""),
             (4, "the licence is discussed at length under this heading", ""), (5, None, ""), (6, "", "")]
    got = scan_licenses(spark.createDataFrame(texts, TEXTS), license_templates(spark), "doc_id", "text")
    assert {(r.doc_id, r.license) for r in got.collect()} == {(1, "MIT"), (2, "Proprietary"), (3, "GPL-3.0")}


def test_licenses_across_lines_and_in_full(spark):
    # Documents made up for this test, around the licences' own words.
    full = {name: text for name, text in LICENSE_TEXTS if len(text) > 600}
    texts = [(1, "Copyright (c) 2024 Acme. All rights reserved.", ""),
             (2, "# This work is licensed under the GNU\n# General Public License, version 3.\n", ""),
             (3, "Licensed under the Apache License, Version 1.1 and nothing else", ""),
             *((4 + i, f"{words(i, 300)}\n * {full[name].replace(', ', chr(10) + ' * ')}\n{words(i + 9, 300)}", name)
               for i, name in enumerate(sorted(full)))]
    got = scan_licenses(spark.createDataFrame(texts, TEXTS), license_templates(spark), "doc_id", "text").collect()
    assert {(r.doc_id, r.license, r.n_lines) for r in got} == {
        (1, "Proprietary", 1), (2, "GPL-3.0", 1), *((k, name, 1) for k, _, name in texts[3:])}
    own = license_templates(spark, [("own", words(50, 2000))])
    long = spark.createDataFrame([(1, f"{words(51, 90)} {words(50, 2000)}", "")], TEXTS)
    assert [r.dice for r in scan_licenses(long, own, "doc_id", "text").collect()] == [1.0]


def test_only_the_longest_snapshots_are_rendered(spark):
    # Chat turns made up for this test.
    a, b, c = ("user", "hi"), ("assistant", "hello <|im_end|>"), ("user", None)
    logs = {1: [a], 2: [a, b], 3: [a, b, c], 4: [a, b, c], 5: [b, a], None: [a]}
    rows = [(k, i, *t) for k, v in logs.items() for i, t in enumerate(v)] * 2
    got = render_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {(r.conv_id, r.n_turns, r.n_copies) for r in got} == {(3, 3, 2), (5, 2, 1)}
    chat = next(r.chat for r in got if r.conv_id == 3)
    assert chat == ("<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello < |im_end|><|im_end|>\n"
                    "<|im_start|>user\n<|im_end|>\n")


def test_languages_and_quality_of_held_out_documents(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").where("doc_id is not null")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit_language_model(docs.where(~held_out), "text", "lang")
    odd = spark.createDataFrame([(-1, None, "x"), (-2, "", "x"), (-3, "12 !", "x")], "doc_id long, text string, lang string")
    both = docs.where(held_out).select("doc_id", "text", "lang").union(odd)
    rows = label_languages(both, model, "text", [F.col("doc_id"), F.col("lang")]).collect()
    assert {r.lang_pred for r in rows if r.doc_id < 0} == {"und"}
    known = [r for r in rows if r.doc_id >= 0]
    assert sum(r.lang == r.lang_pred for r in known) >= 0.95 * len(known)

    labelled = docs.join(spark.read.parquet(f"{sf_small}/labels.parquet").select("doc_id", "quality"), "doc_id")
    lines = fit_line_model(labelled.drop("quality"), "text", labelled.where(~held_out).select("doc_id", "quality"),
                           "doc_id", "quality")
    scored = score_quality(labelled.where(held_out), lines, "text", [F.col("quality")]).collect()
    assert sum((r.score >= 0.3) == r.quality for r in scored) >= 0.9 * len(scored)
    assert all(0 <= r.score <= 1 for r in score_quality(odd, lines, "text", [F.col("doc_id")]).collect())


def test_languages_in_any_alphabet_are_told_apart(spark):
    # Sentences made up for this test.
    texts = {"bn": "আমি বাংলায় গান গাই এবং বই পড়ি", "ta": "நான் தமிழில் பாடல் பாடுகிறேன்", "am": "እኔ መጽሐፍ አነባለሁ",
             "km": "ខ្ញុំ អាន សៀវភៅ", "en": "I sing songs and read books"}
    rows = spark.createDataFrame([(text, lang) for lang, text in texts.items()], "text string, lang string")
    model = fit_language_model(rows, "text", "lang")
    wide = spark.createDataFrame([("Ｉ ｓｉｎｇ ｓｏｎｇｓ", "en")], "text string, lang string")
    got = label_languages(rows.union(wide), model, "text", [F.col("lang")]).collect()
    assert [(r.lang_pred, r.score) for r in got] == [(r.lang, 1.0) for r in got]


def test_a_document_delivered_twice_is_kept_once(spark):
    a, b = words(1, 40), words(2, 40)
    docs = spark.createDataFrame([(1, a, ""), (1, a, ""), (1, b, ""), (None, b, ""), (None, b, "")], TEXTS)
    got = corpus_pipeline.drop_similar_documents(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == sorted([(1, a), (1, b), (0, b)])


def test_cut_texts_keep_their_own_characters(spark):
    # Made-up texts; the replacement character is part of the second one, and é and è begin with the same byte.
    shared = words(7, 30)
    docs = spark.createDataFrame([(1, f"{shared}é", 0), (2, f"OWN \ufffd TEXT{shared}è tail", 0)],
                                 "doc_id long, text string, n_chars long")
    got = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert got == {1: f"{shared}é", 2: "OWN \ufffd TEXTè tail"}


def test_copies_of_a_text_do_not_weigh_on_the_model(spark):
    rows = [(words(i, 20), f"l{i}") for i in range(9)]
    once, often = (spark.createDataFrame(r, "text string, lang string") for r in (rows, rows + rows[:1] * 300))
    a, b = (fit_language_model(r, "text", "lang").trigrams for r in (once, often))
    assert (a == b).all()
    assert len(fit_language_model(often, "text", "lang", max_texts=3).languages) == 3


def test_small_lists_still_give_all_neighbours(spark):
    rows = [(i, [100.0 * (i % 3), float(i), 1.0]) for i in range(12)]
    vectors = usable_vectors(spark.createDataFrame(rows, "id long, v array<double>"), "id", "v")
    got = nearest_neighbours(vectors, vectors, fit_index(vectors), k=10, probes=1)
    assert {r["count"] for r in got.groupBy("query").count().collect()} == {10}


def test_pipeline_stages_keep_columns_that_share_names_with_results(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    for name in ("score", "body", "kept", "n_removed", "n_bytes", "n_spans", "row", "digest", "component", "label"):
        docs = docs.withColumn(name, F.lit(name))
    for _, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, docs, sf_small)
        assert kept.columns == docs.columns
        assert kept.where("score <> 'score' or body <> 'body' or row <> 'row'").count() == 0
        assert 0 < kept.count() <= docs.count()


def test_more_languages_than_a_byte_can_number(spark):
    draw = random.Random(5)  # made-up languages, each with words of its own three letters
    texts = []
    for i in range(200):
        letters = draw.sample("abcdefghijklmnopqrstuvwxyz", 3)
        texts.append((f"l{i:03}", " ".join("".join(draw.choices(letters, k=6)) for _ in range(40))))
    rows = spark.createDataFrame(texts, "lang string, text string")
    got = label_languages(rows, fit_language_model(rows, "text", "lang"), "text", [F.col("lang")]).collect()
    assert sum(r.lang == r.lang_pred for r in got) >= 190
