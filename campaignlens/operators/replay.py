"""The platform table as it stood after each landing of drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignlens.config import CAMPAIGN_KEY, ORDER_COLUMNS
from campaignlens.functions import cents, round_ratio_half_even, with_position
from campaignlens.functions.lineage import cut_lineage
from campaignlens.functions.ordering import running_sum
from campaignlens.operators.cleaning import is_valid, normalize_columns
from campaignlens.operators.gold import with_budget_advice
from campaignlens.operators.kpis import add_kpis


def _reigns(bronze: DataFrame) -> DataFrame:
    """Rows that were ever a key's first row, with ``since`` and ``until``, the landings between which they were.

    A key's rows are reduced to the first of each landing before they are compared over time.
    """
    order = F.struct(*ORDER_COLUMNS)
    of_landing = Window.partitionBy(*CAMPAIGN_KEY, "since").orderBy(*ORDER_COLUMNS)
    by_time = Window.partitionBy(*CAMPAIGN_KEY).orderBy("since")
    candidates = bronze.withColumn("_n", F.row_number().over(of_landing)).where("_n = 1").drop("_n")
    before = F.min(order).over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    firsts = candidates.withColumn("_before", before).where(F.col("_before").isNull() | (order < F.col("_before")))
    return firsts.drop("_before").withColumn("until", F.lead("since").over(by_time))


def replay_platform_advice(bronze: DataFrame, landings: DataFrame) -> DataFrame:
    """Platform campaigns, profit, ROI and budget advice as of every landing, over the drops landed by then.

    ``landings`` has ``export_file`` and ``as_of``, when that drop landed; drops without one take no part.
    A late drop can take over keys that were counted before.  Each row is counted where it became a key's
    first and taken back where it stopped being so; running sums of these few changes give every table.
    """
    dated = bronze.join(landings.select("export_file", F.col("as_of").alias("since")), "export_file")
    landed = cut_lineage(dated.select("export_file", F.col("since").alias("as_of")).distinct())
    moments = landed.groupBy("as_of").agg(F.count(F.lit(1)).alias("_landed"))
    counted = running_sum(moments, [F.col("as_of")], "_landed", "drops")
    times = cut_lineage(with_position(counted, [F.col("as_of")], "at").select("as_of", "drops", "at"))

    silver = add_kpis(normalize_columns(_reigns(dated).where(is_valid()))).where("ad_platform is not null")
    changes = F.explode(F.array(F.struct(F.col("since").alias("as_of"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("as_of"), F.lit(-1).alias("sign"))))
    moved = silver.select("ad_platform", "user_id", "profit", "roi_percentage", changes.alias("c")).where("c.as_of is not null")
    amounts = {
        "rows": F.lit(1), "total_campaigns": F.col("user_id").isNotNull().cast("long"), "profit": cents("profit"),
        "roi": cents("roi_percentage"), "rois": F.col("roi_percentage").isNotNull().cast("long"),
    }
    sums = moved.groupBy("ad_platform", "c.as_of").agg(*[F.coalesce(F.sum(v * F.col("c.sign")), F.lit(0)).alias(c) for c, v in amounts.items()])
    # From here on there is one row per platform and landing at most.
    by_time = Window.partitionBy("ad_platform").orderBy("at")
    upto = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = sums.join(times, "as_of").select("ad_platform", "at", F.lead("at").over(by_time).alias("_next"), *[F.sum(c).over(upto).alias(c) for c in amounts])
    last = times.agg(F.max("at").alias("_last"))
    lasting = states.join(F.broadcast(last)).where("rows > 0").withColumn("at", F.explode(F.sequence("at", F.coalesce(F.col("_next") - 1, "_last"))))
    table = lasting.join(times, "at").select(
        "as_of", "ad_platform", "drops", "total_campaigns", (F.col("profit") / 100.0 + 0.0).alias("total_profit"),
        F.when(F.col("rois") > 0, round_ratio_half_even(F.col("roi"), F.col("rois")) / 100.0 + 0.0).alias("avg_roi"),
    )
    return with_budget_advice(table, per=("as_of",))
