"""Take users or whole drops out of every stored layer of a refresh store.

A snapshot that holds such rows is replaced by one without them; the old folder stays readable until
the new one is complete.  The gold of every run whose silver changed is built again.  Both jobs list what
they remove first (:mod:`exclusions`) and can be started again after a stop: they go on with the snapshots
that still hold listed rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from campaignlens.config import BRONZE_NAME, GOLD_TABLES, REJECTED_NAME, SILVER_NAME
from campaignlens.plans import storage as S
from campaignlens.plans.exclusions import exclude, excluded, without_excluded
from campaignlens.plans.layers import cleaned, rebuild_stale_gold
from campaignlens.plans.serving import serve_gold_tables

# Layer as reported, folder and snapshot name.
ROW_LAYERS = (("bronze", "bronze", BRONZE_NAME), ("silver", "silver", SILVER_NAME), ("quarantine", "silver", REJECTED_NAME))


@dataclass
class Removal:
    """``layers``: rows before, removed and after per layer, over all snapshots.  ``left_over``: folders of
    earlier processes that nothing reads any more but that still hold the removed rows; delete them."""

    layers: DataFrame
    left_over: list[str]


def superseded_folders(spark: SparkSession, root: str) -> list[str]:
    """Folders of snapshots that have a newer complete folder, and of gold tables that were built again."""
    found = []
    for _, layer, name in ROW_LAYERS:
        for stamp, current in S.complete_snapshots(spark, root, layer, name):
            found += S.attempts_before(spark, root, layer, name, stamp, current)
    for stamp, folders in S.recorded_runs(spark, root, "gold").items():
        for table in GOLD_TABLES:
            found += S.attempts_before(spark, root, f"gold/{table}", table, stamp, folders[table])
    return found


def _finish(spark: SparkSession, root: str, counts: list[tuple], fmt: str, database: str | None) -> Removal:
    """Bring gold and the served tables up to date, then remove what they no longer read."""
    rebuild_stale_gold(spark, root, fmt)
    if database and S.recorded_runs(spark, root, "gold"):
        serve_gold_tables(spark, root, database)
    layers = spark.createDataFrame(counts, "layer string, rows_before long, rows_erased long, rows_after long")
    return Removal(layers, S.remove_own(spark, superseded_folders(spark, root)))


def erase_users(spark: SparkSession, root: str, users: DataFrame, fmt: str = "parquet", database: str | None = None) -> Removal:
    """Erase the rows of ``users`` (column ``user_id``, compared exactly) from every stored snapshot.

    A user's rows never decide about another user's, so silver and the quarantine only lose rows.
    ``database`` names the database that serves this store, if any; it switches to the new gold.
    """
    exclude(spark, root, "user_id", users)
    erased, counts = excluded(spark, root, "user_id"), []
    for label, layer, name in ROW_LAYERS:
        before = gone = after = 0
        for stamp, path in S.complete_snapshots(spark, root, layer, name):
            rows = S.read_snapshot(spark, path, fmt=fmt)
            listed = rows["user_id"] == erased["user_id"]
            held, own = rows.count(), rows.join(erased, listed, "left_semi").count()
            if own:
                path = S.replace_snapshot(rows.join(erased, listed, "left_anti"), root, layer, name, stamp, fmt)
            before, gone, after = before + held, gone + own, after + S.read_snapshot(spark, path, fmt=fmt).count()
        counts.append((label, before, gone, after))
    return _finish(spark, root, counts, fmt, database)


def withdraw_drops(spark: SparkSession, root: str, drops: DataFrame, fmt: str = "parquet", database: str | None = None) -> Removal:
    """Take ``drops`` (column ``export_file``) out of every stored snapshot, as if they had never landed.

    Users and ads whose first row lay in such a drop are judged by their first row in the others, so silver
    and the quarantine are made again from the remaining bronze rows.  Bronze itself is replaced last: as
    long as it holds a listed drop, a restart does the rest of the work.
    """
    exclude(spark, root, "export_file", drops)
    withdrawn = excluded(spark, root, "export_file")
    layers = {label: [0, 0, 0] for label, _, _ in ROW_LAYERS}

    def replace(label: str, rows: DataFrame, stamp: str) -> None:
        layer, name = next(own[1:] for own in ROW_LAYERS if own[0] == label)
        old = S.read_snapshot(spark, S.finished_snapshot(spark, root, layer, name, stamp), fmt=fmt)
        held, own = old.count(), old.join(withdrawn, old["export_file"] == withdrawn["export_file"], "left_semi").count()
        new = S.read_snapshot(spark, S.replace_snapshot(rows, root, layer, name, stamp, fmt), fmt=fmt).count()
        layers[label] = [total + n for total, n in zip(layers[label], (held, own, new))]

    bronzes = dict(S.complete_snapshots(spark, root, "bronze", BRONZE_NAME))
    silvers = [stamp for stamp, _ in S.complete_snapshots(spark, root, "silver", SILVER_NAME)]
    for stamp, path in bronzes.items():
        bronze = S.read_snapshot(spark, path, fmt=fmt)
        if bronze.join(withdrawn, bronze["export_file"] == withdrawn["export_file"], "left_semi").isEmpty():
            continue
        kept = without_excluded(bronze, root)
        # Silver was made from the newest bronze of its time.
        if made_from_it := [s for s in silvers if max((b for b in bronzes if b <= s), default=None) == stamp]:
            with cleaned(kept) as made:
                for own in made_from_it:
                    replace("silver", made[SILVER_NAME], own)
                    replace("quarantine", made[REJECTED_NAME], own)
        rebuild_stale_gold(spark, root, fmt)
        replace("bronze", kept, stamp)
    return _finish(spark, root, [(label, *n) for label, n in layers.items()], fmt, database)
