"""Analyses of the storage listing: newest snapshot per folder, inventory,
late drops and per-run restart points.  The listing is metadata (one row per
object); every step is a DataFrame plan over it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.config import BRONZE_NAME, GOLD_TABLES, SILVER_NAME
from campaignlens.functions.ordering import carry_forward, running_sum, with_position

_STAMP = r"(\d{8}_\d{6})"


def stamp_to_timestamp(stamp):
    """'YYYYMMDD_HHMMSS' read as a UTC timestamp whatever the session time zone
    (null when it is no valid time)."""
    return F.try_to_timestamp(F.concat(stamp, F.lit("Z")), F.lit("yyyyMMdd_HHmmssX"))


def snapshot_prefixes() -> list[str]:
    return ["raw/", "landing/", "bronze/", "silver/"] + [f"gold/{t}/" for t in GOLD_TABLES]


def pick_latest_snapshot(listing: DataFrame) -> DataFrame:
    """For each snapshot folder, the newest non-empty CSV object (ties to the greatest key)."""
    spark = listing.sparkSession
    prefixes = spark.range(1).select(F.explode(F.array(*[F.lit(p) for p in snapshot_prefixes()])).alias("prefix"))
    key = F.col("object_key")
    # The folder a key would be a snapshot of: gold/<table>/ under gold, else its first segment.
    folder = F.when(key.startswith("gold/"), F.regexp_extract(key, r"^(gold/[^/]+/)", 1)).otherwise(
        F.regexp_extract(key, r"^([^/]+/)", 1)
    )
    candidates = listing.where(key.endswith(".csv") & (F.col("size_bytes") > 0)).withColumn("prefix", folder)
    best = candidates.groupBy("prefix").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.max_by(F.struct("object_key", "modified_at"), F.struct("modified_at", "object_key")).alias("best"),
    )
    return prefixes.join(best, "prefix", "left").select(
        "prefix",
        F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"),
        F.col("best.object_key").alias("object_key"),
        F.col("best.modified_at").alias("modified_at"),
    )


def snapshot_inventory(listing: DataFrame) -> DataFrame:
    """Objects, CSVs, empty objects, bytes and time range per top-level folder."""
    folder = F.substring_index("object_key", "/", 1)
    return listing.groupBy(folder.alias("folder")).agg(
        F.count(F.lit(1)).alias("objects"),
        F.count_if(F.col("object_key").endswith(".csv")).alias("csv_objects"),
        F.count_if(F.col("size_bytes") == 0).alias("empty_objects"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("long").alias("total_bytes"),
        F.min("modified_at").alias("oldest_modified_at"),
        F.max("modified_at").alias("newest_modified_at"),
    )


def export_drops(listing: DataFrame) -> DataFrame:
    """Drop objects ``raw/…_YYYYMMDD_HHMMSS.csv`` and ``landing/…`` with the time in their name."""
    pattern = r"^(raw|landing)/[^/]*_" + _STAMP + r"\.csv$"
    return (
        listing.where(F.col("object_key").rlike(pattern))
        .withColumn("folder", F.regexp_extract("object_key", pattern, 1))
        .withColumn("name_stamp", stamp_to_timestamp(F.regexp_extract("object_key", pattern, 2)))
        .where(F.col("name_stamp").isNotNull())
    )


def late_drops_report(listing: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Drops that landed more than ``late_hours`` after their export time, and how many
    drops of the same folder with a later export time landed before them."""
    drops = export_drops(listing).withColumn(
        "delay_hours",
        (F.unix_micros(F.col("modified_at")) - F.unix_micros(F.col("name_stamp"))) / 3.6e9,
    )
    late = drops.where(F.col("delay_hours") > late_hours)
    overtaken = _dominance_counts(
        late.select("object_key", "folder", "name_stamp", "modified_at"),
        drops.select("folder", "name_stamp", "modified_at"),
    )
    return late.join(overtaken, "object_key", "left").select(
        "object_key",
        "name_stamp",
        "modified_at",
        "delay_hours",
        F.coalesce("overtaken_by", F.lit(0)).cast("long").alias("overtaken_by"),
    )


def _dominance_counts(queries: DataFrame, points: DataFrame) -> DataFrame:
    """For each query drop q, count points p of its folder with p.name_stamp > q.name_stamp
    and p.modified_at < q.modified_at (a two-dimensional dominance count).

    Name stamps become dense ranks r within the folder.  The ranks above r are the
    disjoint dyadic blocks (k, (r >> k) + 1) for each level k where bit k of r is 0,
    so every point is listed once per level under its block (k, x >> k) and every
    query asks one block per such level.  Inside a block the count is the number of
    the block's points earlier in time, read off one global running count of points
    over (folder, level, block, time).  Everything is sorts, running sums and
    equi-joins on O(n · log n) rows; no task holds more than its range of them.
    """
    distinct = points.select("folder", "name_stamp").distinct()
    numbered = with_position(distinct, [F.col("folder"), F.col("name_stamp")], name="_g")
    ends = numbered.groupBy("folder").agg(F.min("_g").alias("_start"), (F.max("_g") - F.min("_g")).alias("_top"))
    ranks = numbered.join(ends, "folder").select(
        "folder", "name_stamp", (F.col("_g") - F.col("_start")).alias("r"), "_top"
    )
    # As many levels as the folder's largest rank has binary digits.
    level = F.explode(F.sequence(F.lit(0), F.length(F.bin("_top")) - 1)).alias("k")
    pts = points.join(ranks, ["folder", "name_stamp"]).select("folder", "r", "modified_at", level).select(
        "folder",
        "k",
        F.call_function("shiftright", F.col("r"), F.col("k")).alias("block"),
        "modified_at",
        F.lit(1).alias("is_point"),
        F.lit(None).cast("string").alias("object_key"),
    )
    qs = (
        queries.join(ranks, ["folder", "name_stamp"])
        .select("object_key", "folder", "r", "modified_at", level)
        .withColumn("_anc", F.call_function("shiftright", F.col("r"), F.col("k")))
        .where(F.pmod(F.col("_anc"), F.lit(2)) == 0)
        .select(
            "folder", "k", (F.col("_anc") + 1).alias("block"), "modified_at", F.lit(0).alias("is_point"), "object_key"
        )
    )
    # At equal times queries sort before points: only strictly earlier points count.
    order = [F.col(c) for c in ("folder", "k", "block", "modified_at", "is_point", "object_key")]
    counted = running_sum(pts.unionByName(qs), order, "is_point", "_upto")
    base = counted.groupBy("folder", "k", "block").agg(F.min(F.col("_upto") - F.col("is_point")).alias("_base"))
    return (
        counted.where(F.col("is_point") == 0)
        .join(base, ["folder", "k", "block"])
        .groupBy("object_key")
        .agg(F.sum(F.col("_upto") - F.col("_base")).cast("long").alias("overtaken_by"))
    )


def resume_point_per_run(listing: DataFrame) -> DataFrame:
    """For each past run (a bronze snapshot stamp): which layers completed and where a restart resumes.

    A run's gold objects are those modified from its silver object on and before the
    next run's bronze object: an as-of match of each gold object to the latest run
    whose bronze object is not later, done with a distributed carry-forward.
    """
    bronze_pat = rf"^bronze/{BRONZE_NAME}_{_STAMP}\.csv$"
    silver_pat = rf"^silver/{SILVER_NAME}_{_STAMP}\.csv$"
    gold_pat = r"^gold/([^/]+)/([^/]+)_" + _STAMP + r"\.csv$"
    marker_pat = rf"^gold/_SUCCESS_{_STAMP}$"

    runs = listing.where(F.col("object_key").rlike(bronze_pat)).select(
        F.regexp_extract("object_key", bronze_pat, 1).alias("run_stamp"),
        (F.col("size_bytes") > 0).alias("bronze_ok"),
        F.col("modified_at").alias("bronze_at"),
    )
    silver = listing.where(F.col("object_key").rlike(silver_pat)).groupBy(
        F.regexp_extract("object_key", silver_pat, 1).alias("run_stamp")
    ).agg(F.max(F.col("size_bytes") > 0).alias("silver_ok"), F.min("modified_at").alias("silver_at"))
    markers = listing.where(F.col("object_key").rlike(marker_pat)).select(
        F.regexp_extract("object_key", marker_pat, 1).alias("run_stamp")
    ).distinct().withColumn("success_marker", F.lit(True))
    gold = listing.where(F.col("object_key").rlike(gold_pat) & (F.col("size_bytes") > 0)).select(
        F.regexp_extract("object_key", gold_pat, 1).alias("table"),
        F.regexp_extract("object_key", gold_pat, 2).alias("_file_table"),
        F.col("modified_at").alias("t"),
    ).where(F.col("table") == F.col("_file_table"))

    events = runs.select(
        F.col("bronze_at").alias("t"), F.lit(0).alias("kind"), "run_stamp", F.lit(None).cast("string").alias("table")
    ).unionByName(
        gold.select("t", F.lit(1).alias("kind"), F.lit(None).cast("string").alias("run_stamp"), "table")
    )
    order = [F.col("t"), F.col("kind"), F.col("run_stamp"), F.col("table")]
    owned = carry_forward(events, order, "run_stamp", "_run").where(F.col("kind") == 1)
    gold_of_run = (
        owned.join(silver.select(F.col("run_stamp").alias("_run"), "silver_at"), "_run")
        .where(F.col("t") >= F.col("silver_at"))
        .groupBy(F.col("_run").alias("run_stamp"))
        .agg(F.count_distinct("table").alias("gold_tables"))
    )
    out = (
        runs.join(silver, "run_stamp", "left")
        .join(gold_of_run, "run_stamp", "left")
        .join(markers, "run_stamp", "left")
        .select(
            "run_stamp",
            "bronze_ok",
            F.coalesce("silver_ok", F.lit(False)).alias("silver_ok"),
            F.coalesce("gold_tables", F.lit(0)).cast("long").alias("gold_tables"),
            F.coalesce("success_marker", F.lit(False)).alias("success_marker"),
        )
    )
    return out.withColumn(
        "resume_from",
        F.when(~F.col("bronze_ok"), "bronze")
        .when(~F.col("silver_ok"), "silver")
        .when(F.col("gold_tables") < len(GOLD_TABLES), "gold")
        .otherwise("done"),
    )


def kept_snapshots(listing: DataFrame) -> DataFrame:
    """Every layer snapshot in the listing and whether to keep it.

    The newest run that finished is the base: what landed before its bronze and silver objects is replaced.
    Everything stays if no run has finished.
    """
    gold = "|".join(f"gold/{t}/{t}" for t in GOLD_TABLES)
    pattern = rf"^((bronze/{BRONZE_NAME}|silver/{SILVER_NAME}|{gold})_{_STAMP}\.csv|gold/_SUCCESS_{_STAMP})\z"
    snapshots = listing.where(F.col("object_key").rlike(pattern))
    base = resume_point_per_run(listing).where("resume_from = 'done'").agg(F.max("run_stamp").alias("stamp"))
    own = F.concat(F.lit(f"bronze/{BRONZE_NAME}_"), "stamp", F.lit(".csv")), F.concat(F.lit(f"silver/{SILVER_NAME}_"), "stamp", F.lit(".csv"))
    named = base.select(F.explode(F.array(*own)).alias("object_key"))
    limit = listing.join(named, "object_key").agg(F.min("modified_at").alias("_limit"))  # one row, null if no run is done
    return snapshots.join(limit).select("object_key", "size_bytes", F.coalesce(F.col("modified_at") >= F.col("_limit"), F.lit(True)).alias("keep"))
