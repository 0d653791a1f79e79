"""Every training-text operator over the whole tables in a folder, with production settings."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.functions.lineage import checkpoint_dir
from campaignlens.llm import (
    backoff_lm, chat, decontaminate, importance, language, lexical_search, line_rules, packing, quality_model, sharding,
    simhash, training_order, url_filter,
)

TOKENIZER = "byte_bpe_50k.json"
ORDER_KEY = 2026
URL_RULES = {
    "com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block",
}


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file() -> str:
    """The vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept out of training: ``part`` of ``parts`` by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are copies of each other: fingerprint and smallest id of the group."""
    return simhash.near_duplicates(read(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = read(spark, data_dir, "documents")
    trees = language.learn(docs.where(~held_out(3, 1)))
    found = language.predicted(F.col("text"), trees, spark.sparkContext)
    return docs.select("doc_id", held_out(3, 1).alias("held_out"), found.alias("p")).select("doc_id", "held_out", "p.*")


def fitted_quality(spark: SparkSession, data_dir: str) -> quality_model.QualityModel:
    """The quality model of the labelled documents that are not held out."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels").select("doc_id", "quality")
    return quality_model.learn(docs.where(~held_out(3, 1)).select("doc_id", "text").join(labels, "doc_id"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is to be good text."""
    model = fitted_quality(spark, data_dir)
    score = quality_model.quality(F.col("text"), model, spark.sparkContext)
    scored = read(spark, data_dir, "documents").select("doc_id", held_out(3, 1).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document are passages of benchmark items, and of which."""
    docs = read(spark, data_dir, "documents")
    found = docs.select("doc_id", decontaminate.contamination(docs, read(spark, data_dir, "benchmark")).alias("c"))
    return found.select(
        "doc_id", "c.n_words", "c.n_hit", F.size("c.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("c.items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("c.n_hit") > 0).alias("contaminated"),
    )


def ordered_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards in training order and list the sequences read back: slot,
    shard, byte offset in the shard's file, and checksum of the stored ids."""
    folder = f"{checkpoint_dir(spark)}/training-order-{uuid.uuid4().hex}"
    total = training_order.write_shards(read(spark, data_dir, "documents"), folder, tokenizer_file(), ORDER_KEY)
    if not total:
        return spark.createDataFrame([], "slot long, shard int, offset long, ids_crc32 long")
    offset = (F.col("slot") % training_order.SHARD_SEQUENCES) * (2 * training_order.LENGTH + 1)
    return training_order.read_shards(spark, folder).select("slot", "shard", offset.alias("offset"), F.crc32("ids").alias("ids_crc32"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line and repetition rules on every document, with the figures behind each verdict."""
    judged = read(spark, data_dir, "documents").select("doc_id", line_rules.verdict(F.col("text")).alias("v"))
    return judged.select("doc_id", "v.*").drop("cleaned")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, and its shard once another is added."""
    placed = sharding.assign_shards(read(spark, data_dir, "documents"), 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def formatted_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and describe what can be read back from the formatted text."""
    formatted = chat.render(chat.final_messages(chat.turns_as_events(conversations)))
    back = formatted.select(
        "conv_id", "formatted", chat.parse(F.col("formatted")).alias("turns"), chat.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned")
    )
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 2,048 tokens."""
    return packing.pack(read(spark, data_dir, "documents"), tokenizer_file())


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document under a model of nine tenths of them."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    scored = backoff_lm.score_texts(docs, ~held_out(10, 0))
    return scored.select("doc_id", held_out(10, 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to keep, from their URLs."""
    return url_filter.judged(read(spark, data_dir, "pages"), URL_RULES)


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A draw of the documents that look most like benchmark items, with the score of every document."""
    drawn = importance.resampled(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank", "n_words")


def documents_near_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that share the most telling words with each benchmark item."""
    return lexical_search.ranked_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
