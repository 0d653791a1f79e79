"""Streaming jobs survive a stop in the middle of a state write or a lost checkpoint folder and end at
the batch answer."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from campaignlens.operators import gold as G
from campaignlens.operators.bronze import to_bronze
from campaignlens.operators.cleaning import export_file_quality
from campaignlens.operators.silver import to_silver
from campaignlens.plans import storage as S
from campaignlens.sources.tables import read_ad_records, read_platform_rates
from campaignlens.streaming.drops import BronzeStream, FileQualityStream, PlatformKpiStream, landing_stream


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _land_in_waves(spark, data_dir, waves=3):
    # Drops land whole, latest name first, so later waves hold earlier-named drops.
    names = [r[0] for r in read_ad_records(spark, data_dir).select("export_file").distinct().orderBy(F.desc("export_file")).collect()]
    size = -(-len(names) // waves)
    for i in range(0, len(names), size):
        yield i // size, read_ad_records(spark, data_dir).where(F.col("export_file").isin(names[i:i + size]))


@pytest.mark.parametrize("job_class", [PlatformKpiStream, FileQualityStream])
@pytest.mark.parametrize("stopped_write", [1, 2])
def test_stream_recovers_from_a_stopped_state_write(spark, small_dir, monkeypatch, job_class, stopped_write):
    root, rates = S.fresh_store(spark), read_platform_rates(spark, small_dir)
    job, write, calls = job_class(spark, rates, f"{root}/state"), S.write_version, []

    def stopping(df, folder, number):
        calls.append(folder)
        if len(calls) != stopped_write:
            return write(df, folder, number)
        df.limit(1).write.parquet(partial := f"{folder}/{number:012d}_stopped")
        fs, marker = S._fs(spark, partial + "/_SUCCESS")
        fs.delete(marker, False)
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(S, "write_version", stopping)
    for wave, rows in _land_in_waves(spark, small_dir):
        rows.write.parquet(f"{root}/landing/wave_{wave}")
        # The last wave comes to a query that has lost its checkpoint folder and reads every file again.
        checkpoint = f"{root}/checkpoint_{wave // 2}"
        try:
            job.start(landing_stream(spark, f"{root}/landing"), checkpoint).awaitTermination()
        except Exception:
            job.start(landing_stream(spark, f"{root}/landing"), checkpoint).awaitTermination()
    assert len(calls) > stopped_write
    bronze = to_bronze(read_ad_records(spark, small_dir), rates)
    expected = G.platform_performance(to_silver(bronze)) if job_class is PlatformKpiStream else export_file_quality(bronze)
    assert _rows(job.table_now()) == _rows(expected)


def test_bronze_takes_each_file_once(spark, small_dir, monkeypatch):
    """Also after a stop between rows and commit, one file a batch, and under a new checkpoint folder."""
    root, rates = S.fresh_store(spark), read_platform_rates(spark, small_dir)
    job, commit, calls = BronzeStream(spark, rates, f"{root}/bronze"), S.commit_version, []

    def stopping(spark, path):
        calls.append(path)
        if len(calls) == 2:
            raise RuntimeError("stopped for the test")
        commit(spark, path)

    monkeypatch.setattr(S, "commit_version", stopping)
    assert job.table_now() is None
    for wave, rows in _land_in_waves(spark, small_dir):
        rows.repartition(2).write.parquet(f"{root}/landing/wave_{wave}")
        start = lambda: job.start(landing_stream(spark, f"{root}/landing", files_per_trigger=2), f"{root}/checkpoint_{wave}").awaitTermination()
        try:
            start()
        except Exception:
            start()
    assert len(calls) >= 3
    assert _rows(job.table_now()) == _rows(to_bronze(read_ad_records(spark, small_dir), rates))


def test_file_quality_keeps_only_what_it_counts(spark, small_dir):
    job = FileQualityStream(spark, read_platform_rates(spark, small_dir), S.fresh_store(spark))
    job.process(read_ad_records(spark, small_dir).withColumn("landed_file", F.col("export_file")), 0)
    assert set(job.table.stored().columns) == {"user_id", "ad_id", "export_file", "line_no", "_valid"}
