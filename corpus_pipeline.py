"""From raw documents to packed training sequences, one stored stage after the other.

Each stage takes (spark, docs, data_dir) and works on all rows that the one before it kept.  All but
the last return the columns of ``docs``: ``doc_id``, ``text`` and any others.  Null texts count as empty, which the
quality rules reject; repeated rows are copies of each other; no documents give no sequences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.functions.lineage import checkpoint_dir, cut_lineage
from campaignlens.llm import decontaminate, line_rules, packing, quality_model, queries, simhash


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality model finds more likely bad than good."""
    model = queries.fitted_quality(spark, data_dir)
    return docs.where(quality_model.quality(docs["text"], model, spark.sparkContext) >= 0.5)


def clean_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and failing lines from the others."""
    # Rows leave by explode, since Spark would compute the verdict again for a filter on it.
    kept = F.filter(F.array(line_rules.verdict(docs["text"])), lambda verdict: verdict["kept"])
    judged = docs.select(F.struct("*").alias("doc"), F.explode(kept).alias("verdict"))
    changed = {"text": F.col("verdict.cleaned")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("verdict.cleaned").cast(docs.schema["n_chars"].dataType)
    return judged.select(*[changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group: the one with the smallest id, or any if none has an id."""
    rows = cut_lineage(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")))
    key = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), "doc.doc_id", "row")
    groups = simhash.near_duplicates(rows.select(key.alias("doc_id"), "doc.text"))
    kept = groups.where("doc_id = component_id").select("doc_id.row")
    return rows.join(kept, "row", "left_semi").select("doc.*")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = decontaminate.contamination(docs, queries.read(spark, data_dir, "benchmark"))
    return docs.where(found["n_hit"] == 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place all tokens in training sequences."""
    return packing.pack(docs, queries.tokenizer_file())


STAGES = [
    ("quality classifier", keep_good_text),
    ("quality rules", clean_lines),
    ("near duplicates", drop_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each stored as Parquet in a new folder and read again."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = queries.read(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
