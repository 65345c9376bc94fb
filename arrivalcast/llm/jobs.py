"""The operators applied to the tables of a folder, one function per job."""

from __future__ import annotations

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrivalcast.llm.chat import render_chats
from arrivalcast.llm.decontaminate import find_leaks
from arrivalcast.llm.jaccard_join import similar_texts
from arrivalcast.llm.language import fit_language_model, label_languages
from arrivalcast.llm.licenses import license_templates, scan_licenses
from arrivalcast.llm.neighbours import fit_index, nearest_neighbours, usable_vectors
from arrivalcast.llm.phrases import find_collocations
from arrivalcast.llm.pieces import decode_pieces, encode_pieces
from arrivalcast.llm.quality import fit_line_model, score_quality
from arrivalcast.llm.sharding import assign_shards
from arrivalcast.llm.suffix_dedup import remove_repeated_passages

QUALITY_THRESHOLD = 0.3


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main language of every document; fold 1 of 3 is held out of training."""
    docs = _table(spark, sf_dir, "documents")
    held_out = F.coalesce(_fold(3) == 1, F.lit(False))
    model = fit_language_model(docs.where(~held_out), "text", "lang")
    return label_languages(docs, model, "text", [F.col("doc_id"), held_out.alias("held_out")]).select(
        "doc_id", "held_out", "lang_pred", "score", F.size("spans").alias("n_spans"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document; fold 0 of 5 is held out of training."""
    docs = _table(spark, sf_dir, "documents")
    held_out = F.coalesce(_fold(5) == 0, F.lit(False))
    labels = _table(spark, sf_dir, "labels").where(~held_out).select("doc_id", "quality")
    model = fit_line_model(docs, "text", labels, "doc_id", "quality")
    scored = score_quality(docs, model, "text", [F.col("doc_id"), held_out.alias("held_out")])
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences that each document names or contains."""
    return scan_licenses(_table(spark, sf_dir, "documents"), license_templates(spark), "doc_id", "text")


def document_shards(spark: SparkSession, sf_dir: str, max_bytes: int = 128 << 20) -> DataFrame:
    """A shard of at most ``max_bytes`` bytes of text for every document."""
    return assign_shards(_table(spark, sf_dir, "documents"), [F.col("doc_id")], F.octet_length("text"),
                         [F.col("doc_id")], max_bytes)


def rendered_chats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Training texts of the conversations that no longer one continues."""
    return render_chats(_table(spark, sf_dir, "conversations"))


def embedding_neighbours(spark: SparkSession, sf_dir: str, probe_share: float = 0.6) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, from the nearest ``probe_share`` of the lists."""
    vectors = usable_vectors(_table(spark, sf_dir, "embeddings"), "vec_id", "embedding")
    index = fit_index(vectors)
    found = nearest_neighbours(vectors, vectors.where("key % 100 = 0"), index,
                               probes=math.ceil(probe_share * len(index.centres)))
    return found.select(F.col("query").alias("query_id"), "rank", F.col("key").alias("vec_id"),
                        F.col("distance").alias("score"))


def document_pieces(spark: SparkSession, sf_dir: str, model_path: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives its text again."""
    model = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = _table(spark, sf_dir, "documents").select("doc_id", F.col("text"), F.xxhash64("text").alias("digest"))
    encoded = encode_pieces(docs, model, "text").withColumn("n_tokens", F.size("tokens"))
    kept = encoded.withColumn("copy", F.col("tokens"))
    return decode_pieces(kept, model, "copy").select(
        "doc_id", "n_tokens", "tokens", (F.xxhash64("text") == F.col("digest")).alias("round_trip"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their word triples."""
    found = similar_texts(_table(spark, sf_dir, "documents"), "doc_id", "text", n=3, min_percent=90)
    return found.select("doc_id", F.col("n_grams").alias("n_shingles"), F.col("component").alias("component_id"))


def unrepeated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What remains of each document without passages of 50 bytes that an earlier one has."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs, "doc_id", "text", length=50).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def leaked_benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, copied or paraphrased."""
    found = find_leaks(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"),
                       "doc_id", "text", "item_id", "text")
    return found.withColumnRenamed("item", "item_id")


def collocated_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words attract each other most."""
    return find_collocations(_table(spark, sf_dir, "documents"), "text", "lang")
