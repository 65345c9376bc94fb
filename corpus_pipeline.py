"""From raw documents to token ids, in stages that each read what the last one kept.

``STAGES`` lists (name, function); a function takes (spark, docs, sf_dir) and
returns a DataFrame.  All but the last return the columns of ``documents``.
``run`` writes each stage's result as Parquet below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrivalcast.llm.decontaminate import find_leaks
from arrivalcast.llm.jaccard_join import similar_texts
from arrivalcast.llm.pieces import encode_pieces
from arrivalcast.llm.quality import fit_line_model, score_quality
from arrivalcast.llm.suffix_dedup import remove_repeated_passages
from arrivalcast.session import bounded_broadcast, new_run_dir

QUALITY_THRESHOLD = 0.3


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the line classifier, fitted to the labelled ones, scores below the threshold."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = fit_line_model(docs, "text", labels, "doc_id", "quality")
    rest = F.struct(*(c for c in docs.columns if c != "text")).alias("row")
    scored = score_quality(docs, model, "text", [rest], keep_text=True)
    return scored.where(F.col("score") >= QUALITY_THRESHOLD).select("row.*", "text").select(*docs.columns)


def drop_similar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of exact and near copies.

    Rows that share an id are one document and stay together, but of rows with
    the same id (or none) and the same text one is kept.  Otherwise rows without
    an id or without words have no copies.
    """
    groups = similar_texts(docs, "doc_id", "text", n=5, min_percent=80)
    copies = groups.where(F.col("component") != F.col("doc_id")).select("doc_id")
    first = docs.join(bounded_broadcast(copies), "doc_id", "left_anti").select(*docs.columns)
    # Equal rows are rare: they are found on ids and hashes, and only their texts are moved.
    digest = F.xxhash64("text", F.coalesce("doc_id", F.lit(-1)), F.col("doc_id").isNull())
    again = bounded_broadcast(docs.groupBy(digest.alias("digest")).count().where("count > 1").select("digest"))
    rows = first.select(F.struct("*").alias("row"), digest.alias("digest"))
    once = rows.join(again, "digest", "left_semi").groupBy("digest").agg(F.min("row").alias("row"))
    return rows.join(again, "digest", "left_anti").select("row.*").union(once.select("row.*"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; a text of which nothing remains is dropped."""
    rest = docs.select("doc_id", F.struct(*(c for c in docs.columns if c != "text")).alias("row"),
                       F.col("text").isNull().alias("missing"), F.col("text").alias("body"))
    cut = remove_repeated_passages(rest, "doc_id", "body", whole_characters=True)
    text = F.when(~F.col("missing"), F.col("kept").cast("string"))
    return (cut.where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_bytes")))
            .select("row.*", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
            .select(*docs.columns))


def drop_leaked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    leaks = find_leaks(docs, items, "doc_id", "text", "item_id", "text").select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the model in the folder that TOKENIZER_DIR names."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(docs, model, "text").withColumn("n_tokens", F.size("tokens"))


STAGES = [
    ("quality", keep_good_documents),
    ("near copies", drop_similar_documents),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_leaked_documents),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents of ``sf_dir`` and return the last one's result."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
