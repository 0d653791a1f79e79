"""Incremental keep-first merge: fold newly landed drops into a keyed table instead of
rebuilding it from every drop.

The table holds, per (user_id, ad_id), the key's first bronze row by
(export_file, line_no) over every drop merged so far, whether that row is valid,
and its silver columns when it is.  A merge adds one folder with the rows that became
first (``_sign`` 1) and those they replaced (-1), and rewrites nothing: a reader takes
the first of a key's rows in all folders.  So a merge that is stopped leaves the table
as it was, and merging a drop twice adds nothing.  Now and then the first rows are
stored anew as one folder, from which readers then start.  That folder is split into
buckets by a hash of the key, so a later merge opens only the buckets of its own keys.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campaignlens.config import CAMPAIGN_KEY, GOLD_TABLES, KPI_COLUMNS, LABEL_COLUMNS, ORDER_COLUMNS
from campaignlens.functions.lineage import cut_lineage
from campaignlens.operators.bronze import BRONZE_COLUMNS
from campaignlens.operators.cleaning import RULE_COLUMNS, dedup_keep_first, is_valid, normalize_columns
from campaignlens.operators.counters import COUNTER_KEYS, count_changes, segments_from_counters
from campaignlens.operators.gold import table_from_segments
from campaignlens.operators.kpis import add_kpis, add_labels
from campaignlens.plans import storage as S
from campaignlens.plans.exclusions import exclude, excluded, without_excluded
from campaignlens.plans.repeats import RepeatedKeys

COMPACT_AFTER = 16  # merges between two times that the first rows are stored anew
BUCKET_ROWS = 1_000_000  # first rows of one bucket, about
MOST_BUCKETS = 1 << 14  # folders that a table is split into; beyond this the buckets grow


def _same_key(left: DataFrame, right: DataFrame) -> Column:
    cond = None
    for k in CAMPAIGN_KEY:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def _bucket(buckets: Column) -> Column:
    """The bucket of a row's key, of ``buckets``."""
    return F.pmod(F.xxhash64(*CAMPAIGN_KEY), buckets).cast("int")


def with_silver_columns(firsts: DataFrame) -> DataFrame:
    """Add ``_valid`` and the silver columns (standardised text, KPIs, labels) to first rows;
    invalid rows keep their bronze text and get null KPIs and labels."""
    keep_raw = ("gender", "location", "ad_platform")
    valid = firsts.withColumn("_valid", is_valid()).withColumns({f"_raw_{c}": F.col(c) for c in keep_raw})
    enriched = add_labels(add_kpis(normalize_columns(valid)))
    cols = []
    for c in enriched.columns:
        if c.startswith("_raw_"):
            continue
        if c in KPI_COLUMNS or c in LABEL_COLUMNS:
            cols.append(F.when(F.col("_valid"), F.col(c)).alias(c))
        elif c in keep_raw:
            cols.append(F.when(F.col("_valid"), F.col(c)).otherwise(F.col(f"_raw_{c}")).alias(c))
        else:
            cols.append(F.col(c))
    return enriched.select(*cols)


class FirstRowTable:
    """The keyed keep-first table at ``path``, with one writer at a time.  Without ``silver_columns`` it keeps
    only where a key's first row is and whether that row is valid, for counts that need no more."""

    def __init__(self, spark: SparkSession, path: str, compact_after: int = COMPACT_AFTER, bucket_rows: int = BUCKET_ROWS,
                 silver_columns: bool = True):
        self.spark, self.path, self.compact_after, self.bucket_rows = spark, path.rstrip("/"), compact_after, bucket_rows
        self.silver_columns = silver_columns
        self.columns = BRONZE_COLUMNS if silver_columns else (*CAMPAIGN_KEY, *ORDER_COLUMNS, *RULE_COLUMNS)

    def changes_after(self, number: int) -> tuple[int, DataFrame | None]:
        """Rows that came and went in the merges after ``number``, and the number of the last merge."""
        merges = {n: path for n, path in S.versions(self.spark, f"{self.path}/changes").items() if n > number}
        return max(merges, default=number), self.spark.read.parquet(*merges.values()) if merges else None

    def last_merge(self) -> int:
        """The number of the last merge, whose folder may be gone since the first rows were stored anew."""
        return max([*S.versions(self.spark, f"{self.path}/changes"), *S.versions(self.spark, f"{self.path}/compact")], default=0)

    def stored(self, keys: DataFrame | None = None) -> DataFrame | None:
        """Rows that are or were a key's first; with ``keys`` only those in buckets that can hold them, and
        the merges since the buckets were made."""
        compact = S.versions(self.spark, f"{self.path}/compact")
        _, changes = self.changes_after(max(compact, default=0))
        rows = None if changes is None else changes.where("_sign = 1").drop("_sign")
        if not compact:
            return rows
        base = self.spark.read.parquet(compact[max(compact)])
        if keys is not None and (any_row := base.select("_buckets").first()):
            own = [r[0] for r in keys.select(_bucket(F.lit(any_row[0]))).distinct().collect()]  # one number per bucket at most
            base = base.where(F.col("_bucket").isin(own))
        base = base.drop("_buckets", "_bucket")
        return base if rows is None else base.unionByName(rows)

    def compact(self, number: int) -> None:
        """Store the first row of every key anew, in buckets, as of merge ``number``."""
        rows = cut_lineage(self.read())
        held = rows.count()
        buckets = F.lit(min(MOST_BUCKETS, held // self.bucket_rows + 1))
        placed = rows.withColumn("_buckets", buckets).withColumn("_bucket", _bucket(buckets))
        writer = placed.repartition("_bucket").write
        if held:  # without rows there would be no bucket, and so no file that tells the columns
            writer = writer.partitionBy("_buckets", "_bucket")
        writer.parquet(S.begin_version(f"{self.path}/compact", number))

    def read(self) -> DataFrame:
        """The first row of every key but those of erased users, with ``_valid``."""
        stored = self.stored()
        if stored is None:
            raise FileNotFoundError(f"nothing was merged into {self.path} yet")
        return dedup_keep_first(without_excluded(stored, self.path))

    def silver(self) -> DataFrame:
        """Current silver rows: keys whose first row is valid."""
        return self.read().where(F.col("_valid")).drop("_valid")

    def merge(self, bronze_batch: DataFrame) -> None:
        """Fold a batch of bronze rows (whole drops) into the table.  Of the stored rows only the
        buckets of the batch's keys are read, and only changed keys are written.  Erased users stay out."""
        allowed = without_excluded(bronze_batch.select(*self.columns), self.path)
        stored = self.stored(allowed.select(*CAMPAIGN_KEY))
        last = self.last_merge()
        keys = allowed.select(*CAMPAIGN_KEY)
        repeated = RepeatedKeys(keys if stored is None else keys.union(stored.select(*CAMPAIGN_KEY)), CAMPAIGN_KEY)
        alone, several = repeated.split(allowed)
        rivals = None if stored is None else repeated.split(stored)[1]
        with S.stored_copy(self._gained(several, rivals)) as gained:
            changes = self._described(alone.unionByName(gained.drop("_known"))).withColumn("_sign", F.lit(1))
            if stored is None:
                S.write_version(changes, f"{self.path}/changes", last + 1)
            else:
                replaced = gained.where("_known is not null").select(*CAMPAIGN_KEY, "_known.*")
                with S.stored_copy(replaced) as replaced:
                    same = [rivals[c] == replaced[c] for c in ORDER_COLUMNS]
                    lost = rivals.join(replaced, [_same_key(rivals, replaced), *same], "left_semi")
                    S.write_version(changes.unionByName(lost.withColumn("_sign", F.lit(-1))), f"{self.path}/changes", last + 1)
        if last + 1 - max(S.versions(self.spark, f"{self.path}/compact"), default=0) >= self.compact_after:
            self.compact(last + 1)

    def _described(self, firsts: DataFrame) -> DataFrame:
        """First rows as the table keeps them."""
        if self.silver_columns:
            return with_silver_columns(firsts)
        return firsts.select(*CAMPAIGN_KEY, *ORDER_COLUMNS, is_valid().alias("_valid"))

    @staticmethod
    def _gained(batch: DataFrame, stored: DataFrame | None) -> DataFrame:
        """Rows of ``batch`` that become their key's first, with ``_known``, the place of the row they replace.
        Of the stored rows only key and place go to meet the batch."""
        place = F.struct(*ORDER_COLUMNS)
        rows = batch.withColumn("_new", F.lit(True))
        if stored is not None:
            rows = rows.unionByName(stored.select(*CAMPAIGN_KEY, *ORDER_COLUMNS, F.lit(False).alias("_new")), allowMissingColumns=True)
        # Stored rows come first within a key.  Both windows follow one order, so rows are sorted once.
        known = F.min(F.when(~F.col("_new"), place)).over(Window.partitionBy(*CAMPAIGN_KEY).orderBy("_new", *ORDER_COLUMNS))
        rank = F.row_number().over(Window.partitionBy(*CAMPAIGN_KEY, "_new").orderBy(*ORDER_COLUMNS))
        ranked = rows.repartition(*CAMPAIGN_KEY).withColumn("_known", known).withColumn("_rank", rank)
        first = F.col("_new") & (F.col("_rank") == 1) & (F.col("_known").isNull() | (place < F.col("_known")))
        return ranked.where(first).drop("_new", "_rank")

    def erase_users(self, users: DataFrame) -> list[str]:
        """Erase the rows of ``users`` (column ``user_id``, compared exactly) and keep them out of later merges.

        Their first rows are taken back in a merge of its own, which counts kept from this table follow, and
        all others are stored anew.  Can be started again after a stop.  Returns the folders that still
        hold erased rows; they can go once all such counts are up to date.
        """
        exclude(self.spark, self.path, "user_id", users)
        last, stored = self.last_merge(), self.stored()
        if stored is None:
            return []
        erased = excluded(self.spark, self.path, "user_id")
        lost = dedup_keep_first(stored.join(erased, stored["user_id"] == erased["user_id"], "left_semi"))
        _, changes = self.changes_after(max(S.versions(self.spark, f"{self.path}/compact"), default=0))
        if changes is not None:  # a stopped erasure may have taken some back already
            back = changes.where("_sign = -1").select(*CAMPAIGN_KEY, *ORDER_COLUMNS)
            same = [lost[c] == back[c] for c in ORDER_COLUMNS]
            lost = lost.join(back, [_same_key(lost, back), *same], "left_anti")
        S.write_version(lost.withColumn("_sign", F.lit(-1)), f"{self.path}/changes", last + 1)
        self.compact(last + 1)
        older = [path for n, path in S.versions(self.spark, f"{self.path}/compact").items() if n <= last]
        return [*S.versions(self.spark, f"{self.path}/changes").values(), *older]


class RunningCounts:
    """Sums over a first-row table, kept current from its changes alone.

    ``count`` turns changes into additive columns per ``keys``.  Every update stores one new version
    made from the last one and the merges since, so an update that is stopped is made up for by the next,
    and readers always see a whole version.
    """

    def __init__(self, table: FirstRowTable, path: str, keys: tuple[str, ...], count: Callable[[DataFrame], DataFrame]):
        self.table, self.path, self.keys, self.count = table, path.rstrip("/"), keys, count

    def update(self) -> None:
        spark, done = self.table.spark, S.versions(self.table.spark, self.path)
        last, changes = self.table.changes_after(max(done, default=0))
        if changes is None:
            return
        counts = self.count(changes)
        if done:
            both = counts.unionByName(spark.read.parquet(done[max(done)]))
            sums = [F.sum(c).alias(c) for c in counts.columns if c not in self.keys]
            counts = both.groupBy(*self.keys).agg(*sums)
        S.write_version(counts, self.path, last)

    def read(self) -> DataFrame | None:
        """The newest version; None before the first update."""
        done = S.versions(self.table.spark, self.path)
        return self.table.spark.read.parquet(done[max(done)]) if done else None


class CurrentGold:
    """The nine gold tables kept current from newly landed drops.  All nine come from one stored version
    of counters, so readers never see some of them updated and others not."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = FirstRowTable(spark, f"{root.rstrip('/')}/firsts")
        count = lambda changes: count_changes(changes.where(F.col("_valid")))
        self.counts = RunningCounts(self.table, f"{root.rstrip('/')}/counters", COUNTER_KEYS, count)

    def segments(self) -> DataFrame | None:
        counters = self.counts.read()
        return None if counters is None else segments_from_counters(counters)

    def tables(self) -> dict[str, DataFrame]:
        segments = self.segments()
        return {} if segments is None else {name: table_from_segments(segments, name) for name in GOLD_TABLES}

    def erase_users(self, users: DataFrame) -> list[str]:
        """Erase ``users`` from the first rows and from all nine tables, for good.  Returns folders of earlier
        processes that nothing reads any more but that still hold erased rows; delete them."""
        superseded = self.table.erase_users(users)
        self.counts.update()
        return S.remove_own(self.table.spark, superseded)


class DropLog:
    """Which drops a merge has folded in, so a restarted merge skips them."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def merged(self) -> DataFrame:
        if not S.exists(self.spark, self.path):
            return self.spark.createDataFrame([], "export_file string")
        return self.spark.read.schema("export_file string").parquet(self.path)  # a stopped write may have left no file

    def record(self, drops: DataFrame) -> None:
        drops.select("export_file").distinct().write.mode("append").parquet(self.path)


def upsert_silver(table: FirstRowTable, log: DropLog, bronze_batch: DataFrame) -> bool:
    """Merge the batch's drops that the log has not seen and record them after the merge; whether
    there were any."""
    fresh = bronze_batch.join(F.broadcast(log.merged()), "export_file", "left_anti")  # names of drops, few beside their rows
    if fresh.isEmpty():
        return False
    table.merge(fresh)
    log.record(fresh)
    return True
