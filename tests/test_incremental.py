"""The incremental merge and the gold tables kept from it end at the answers of a full rebuild."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from campaignlens.config import GOLD_TABLES
from campaignlens.operators.bronze import to_bronze
from campaignlens.operators.silver import SILVER_COLUMNS, to_silver
from campaignlens.plans import storage as S
from campaignlens.plans.layers import gold_tables
from campaignlens.plans.merge import CurrentGold, DropLog, FirstRowTable, upsert_silver
from campaignlens.sources.tables import read_ad_records, read_platform_rates


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_gold_from_batches_equals_a_rebuild(spark, request, which):
    data_dir = request.getfixturevalue(which)
    bronze = to_bronze(read_ad_records(spark, data_dir), read_platform_rates(spark, data_dir))
    gold = CurrentGold(spark, S.fresh_store(spark))
    gold.table.compact_after = 2
    for n in (2, 0, 1, 0):
        gold.table.merge(bronze.where(F.pmod(F.xxhash64("export_file"), F.lit(3)) == n))
        gold.counts.update()
    silver = to_silver(bronze)
    assert _rows(gold.table.silver().select(*SILVER_COLUMNS)) == _rows(silver)
    now, rebuilt = gold.tables(), gold_tables(silver)
    assert set(now) == set(rebuilt) == set(GOLD_TABLES)
    for name in GOLD_TABLES:
        assert _rows(now[name]) == _rows(rebuilt[name]), name


def test_a_small_batch_writes_only_its_changes(spark, small_dir):
    bronze = to_bronze(read_ad_records(spark, small_dir), read_platform_rates(spark, small_dir))
    gold = CurrentGold(spark, S.fresh_store(spark))
    gold.table.merge(bronze.where("line_no > 3"))
    gold.table.merge(bronze.where("line_no <= 3"))
    number, changes = gold.table.changes_after(1)
    assert number == 2 and 0 < changes.count() <= 2 * bronze.where("line_no <= 3").count()
    gold.table.merge(bronze.where("line_no <= 3"))
    assert gold.table.changes_after(2)[1].count() == 0


def test_no_rows(spark, small_dir):
    bronze = to_bronze(read_ad_records(spark, small_dir), read_platform_rates(spark, small_dir)).where("false")
    gold = CurrentGold(spark, S.fresh_store(spark))
    assert gold.tables() == {}
    gold.table.merge(bronze)
    gold.counts.update()
    assert gold.tables()["platform_performance"].count() == 0
    assert gold.tables()["executive_summary"].where("metric = 'Total Campaigns'").first()["value"] == "0"


def test_gold_tables_read_silver_once(spark, small_dir):
    silver = to_silver(to_bronze(read_ad_records(spark, small_dir), read_platform_rates(spark, small_dir)))
    for name, table in gold_tables(silver).items():
        plan = table._jdf.queryExecution().optimizedPlan().toString()
        assert "Relation" not in plan, name  # only the stored segments are read


def test_drop_log_after_a_stopped_first_write(spark):
    log = DropLog(spark, path := f"{S.fresh_store(spark)}/log")
    fs, folder = S._fs(spark, f"{path}/_temporary")
    fs.mkdirs(folder)
    assert log.merged().count() == 0
    log.record(spark.createDataFrame([("a",), ("a",)], "export_file string"))
    assert log.merged().count() == 1


def test_a_small_batch_reads_only_its_buckets(spark, small_dir):
    bronze = to_bronze(read_ad_records(spark, small_dir), read_platform_rates(spark, small_dir))
    table = FirstRowTable(spark, S.fresh_store(spark), compact_after=1, bucket_rows=100)
    table.merge(bronze)
    batch = bronze.where("line_no = 2")
    read = table.stored(batch.select("user_id", "ad_id"))
    assert "_bucket" in read._jdf.queryExecution().executedPlan().toString().partition("PartitionFilters: [")[2].partition("]")[0]
    assert 0 < read.count() < table.stored().count() / 4
    before = _rows(table.read())
    table.merge(batch)
    assert _rows(table.read()) == before


def test_erased_users_leave_the_table_and_stay_out(spark, small_dir):
    bronze = to_bronze(read_ad_records(spark, small_dir), read_platform_rates(spark, small_dir))
    users = to_silver(bronze).select("user_id").where("user_id is not null").distinct().orderBy("user_id").limit(3)
    users = spark.createDataFrame(users.collect(), "user_id string")
    names = [r[0] for r in users.collect()]
    rest = to_silver(bronze.where(F.col("user_id").isNull() | ~F.col("user_id").isin(names)))
    gold = CurrentGold(spark, S.fresh_store(spark))
    assert gold.erase_users(users.where("false")) == []  # nothing was merged yet

    def as_rebuilt():
        assert _rows(gold.table.silver().select(*SILVER_COLUMNS)) == _rows(rest)
        now, rebuilt = gold.tables(), gold_tables(rest)
        return all(_rows(now[name]) == _rows(rebuilt[name]) for name in GOLD_TABLES)

    early, late = bronze.where("line_no <= 20"), bronze.where("line_no > 20")
    gold.table.merge(late)
    gold.counts.update()
    gold.table.merge(early)
    # Stop an erasure after it took the rows back, then start it again.
    compact, gold.table.compact = gold.table.compact, lambda number: 1 / 0
    with pytest.raises(ZeroDivisionError):
        gold.erase_users(users)
    gold.table.compact = compact
    assert gold.erase_users(users) == [] and as_rebuilt()
    for folder in ("changes", "compact"):  # no file holds them any more
        for path in S.versions(spark, f"{gold.table.path}/{folder}").values():
            assert spark.read.parquet(path).where(F.col("user_id").isin(names)).isEmpty()
    gold.table.merge(bronze)
    gold.counts.update()
    assert as_rebuilt()


def test_everyone_erased(spark, small_dir):
    bronze = to_bronze(read_ad_records(spark, small_dir), read_platform_rates(spark, small_dir)).where("user_id is not null")
    gold = CurrentGold(spark, S.fresh_store(spark))
    gold.table.merge(bronze)
    gold.erase_users(bronze.select("user_id"))
    assert gold.table.read().isEmpty() and gold.tables()["platform_performance"].isEmpty()
    gold.table.merge(bronze)
    assert gold.table.read().isEmpty()


def test_a_merge_shuffles_whole_rows_of_the_batch_alone_and_once(spark, small_dir):
    bronze = to_bronze(read_ad_records(spark, small_dir), read_platform_rates(spark, small_dir))
    table = FirstRowTable(spark, S.fresh_store(spark))
    table.merge(bronze.where("line_no > 3"))
    plan = table._gained(bronze.where("line_no <= 3"), table.stored())._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line and "_sign" in line)
    assert "impressions" not in scan


def test_merged_drops_are_left_out_without_a_shuffle(spark, small_dir, monkeypatch):
    bronze = to_bronze(read_ad_records(spark, small_dir), read_platform_rates(spark, small_dir))
    root, merged = S.fresh_store(spark), []
    table, log = FirstRowTable(spark, f"{root}/table"), DropLog(spark, f"{root}/log")
    monkeypatch.setattr(table, "merge", merged.append)
    assert upsert_silver(table, log, bronze) and not upsert_silver(table, log, bronze)
    assert "Exchange hashpartitioning" not in merged[0]._jdf.queryExecution().executedPlan().toString()
