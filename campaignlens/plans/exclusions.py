"""Lists of users and drops that a store must not hold, kept in the store itself.

Every ingest leaves their rows out, so what was removed from the layers does not come back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.plans import storage as S

EXCLUDED_BY = ("user_id", "export_file")


def exclude(spark: SparkSession, root: str, column: str, values: DataFrame) -> None:
    """Add the non-null values of ``column`` to its list."""
    folder = f"{root}/excluded/{column}"
    listed = values.select(column).where(F.col(column).isNotNull()).distinct()
    S.write_version(listed, folder, max(S.versions(spark, folder), default=0) + 1)


def excluded(spark: SparkSession, root: str, column: str) -> DataFrame | None:
    """All values on the list of ``column``, once each; None if there is no list."""
    stored = S.versions(spark, f"{root}/excluded/{column}")
    return spark.read.parquet(*stored.values()).distinct() if stored else None


def without_excluded(rows: DataFrame, root: str) -> DataFrame:
    """Rows of no listed user and no listed drop.  A null user is never on a list."""
    for column in EXCLUDED_BY:
        listed = excluded(rows.sparkSession, root, column)
        if listed is not None:
            rows = rows.join(listed, rows[column] == listed[column], "left_anti")
    return rows
