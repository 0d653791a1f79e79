"""Streaming jobs over landing drops.

Drops land whole, as parquet files under a landing folder, in whatever order they
arrive (late drops included).  Every job is a Structured Streaming query with a
checkpoint folder, so a stopped job restarts where it stopped:

* ``BronzeStream`` prices rows and appends them to bronze.  The names of the files that it
  has taken in are committed together with their rows, so each file lands exactly once, also
  under a new checkpoint folder.
* ``PlatformKpiStream`` and ``FileQualityStream`` fold each micro-batch into a keyed
  keep-first table (:mod:`campaignlens.plans.merge`) and add what changed there to
  stored counters.  A merge recognises rows that it has, not batch numbers, so files
  that come again after a stop, or under a new checkpoint folder, change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.functions.lineage import cut_lineage
from campaignlens.operators.bronze import to_bronze
from campaignlens.operators.gold import table_from_segments
from campaignlens.plans import storage as S
from campaignlens.plans.merge import CurrentGold, FirstRowTable, RunningCounts
from campaignlens.sources.tables import AD_RECORDS_SCHEMA


def landing_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """Rows of drops landing under ``landing`` as parquet, with the declared raw schema."""
    reader = spark.readStream.schema(AD_RECORDS_SCHEMA).option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)


def _trigger(writer, every: str | None):
    """Process what has landed and stop (``every`` None), or run every ``every`` ('1 minute')."""
    return writer.trigger(availableNow=True) if every is None else writer.trigger(processingTime=every)


def _with_file(stream: DataFrame) -> DataFrame:
    """Add the path of the landed file that a row comes from."""
    return stream.select("*", F.col("_metadata.file_path").alias("landed_file"))


class BronzeStream:
    """Bronze rows of landed files, each file once.  Every micro-batch adds one version: its rows and
    the names of all files so far, which readers and later batches see in one step."""

    def __init__(self, spark: SparkSession, rates: DataFrame, path: str):
        self.spark, self.rates, self.path = spark, rates, path.rstrip("/")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        done = S.versions(self.spark, self.path)
        known = self.spark.read.parquet(f"{done[max(done)]}/files") if done else self.spark.createDataFrame([], "landed_file string")
        fresh = batch.join(F.broadcast(known), "landed_file", "left_anti")  # names of files, which are few beside their rows
        names = cut_lineage(fresh.select("landed_file").distinct())
        if names.isEmpty():
            return
        version = S.begin_version(self.path, max(done, default=0) + 1)
        to_bronze(fresh, self.rates).write.parquet(f"{version}/rows")
        known.union(names).write.parquet(f"{version}/files")
        S.commit_version(self.spark, version)

    def start(self, stream: DataFrame, checkpoint: str, every: str | None = None):
        """``stream`` reads files, as :func:`landing_stream` does."""
        writer = _with_file(stream).writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        return _trigger(writer, every).start()

    def table_now(self) -> DataFrame | None:
        """All rows taken in so far; None before the first batch."""
        done = S.versions(self.spark, self.path)
        return self.spark.read.parquet(*[f"{version}/rows" for version in done.values()]) if done else None


class PlatformKpiStream:
    """Platform performance table kept current as drops stream in."""

    def __init__(self, spark: SparkSession, rates: DataFrame, root: str):
        self.rates, self.gold = rates, CurrentGold(spark, root)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.gold.table.merge(to_bronze(batch, self.rates))
        self.gold.counts.update()

    def start(self, stream: DataFrame, checkpoint: str, every: str | None = None):
        writer = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        return _trigger(writer, every).start()

    def table_now(self) -> DataFrame | None:
        segments = self.gold.segments()
        return None if segments is None else table_from_segments(segments, "platform_performance")


def _outcomes(changes: DataFrame) -> DataFrame:
    """Kept and invalid first rows per drop that came or went."""
    signed = lambda valid: F.coalesce(F.sum(F.when(valid, F.col("_sign"))), F.lit(0)).cast("long")
    return changes.groupBy("export_file").agg(
        signed(F.col("_valid")).alias("kept_rows"), signed(~F.col("_valid")).alias("invalid_rows")
    )


class FileQualityStream:
    """Per-drop rows received, duplicates, invalid and kept rows as drops stream in."""

    def __init__(self, spark: SparkSession, rates: DataFrame, root: str):
        self.spark, self.rates, self.received = spark, rates, f"{root.rstrip('/')}/received"
        self.table = FirstRowTable(spark, f"{root.rstrip('/')}/firsts", silver_columns=False)
        self.counts = RunningCounts(self.table, f"{root.rstrip('/')}/outcomes", ("export_file",), _outcomes)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # A file that comes again is listed again with the same count, and readers take it once.
        landed = batch.groupBy("landed_file", "export_file").agg(F.count(F.lit(1)).alias("rows"))
        landed.write.mode("append").parquet(self.received)
        self.table.merge(to_bronze(batch, self.rates))
        self.counts.update()

    def start(self, stream: DataFrame, checkpoint: str, every: str | None = None):
        """``stream`` reads files, as :func:`landing_stream` does: a landed file is counted once."""
        writer = _with_file(stream).writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        return _trigger(writer, every).start()

    def table_now(self) -> DataFrame | None:
        outcomes = self.counts.read()
        if outcomes is None:
            return None
        landed = self.spark.read.parquet(self.received).distinct()
        received = landed.groupBy("export_file").agg(F.sum("rows").alias("rows_in"))
        kept, invalid = F.coalesce("kept_rows", F.lit(0)), F.coalesce("invalid_rows", F.lit(0))
        return received.join(outcomes, "export_file", "left").select(
            "export_file",
            "rows_in",
            (F.col("rows_in") - kept - invalid).alias("duplicate_rows"),
            invalid.alias("invalid_rows"),
            kept.alias("kept_rows"),
        )
