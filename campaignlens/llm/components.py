"""Connected components of a link table, by alternating star contractions.

Each round links every node to the smallest node it can see, until each component is one star.
The rounds are joins and minimums, so a node with very many links is split like any skewed key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.functions.lineage import cut_lineage


def _larger_to_smallest(links: DataFrame) -> DataFrame:
    """Every node links its larger neighbours to the smallest node among itself and them."""
    both = links.select("u", "v").union(links.select("v", "u"))
    smallest = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("least"))
    return both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()


def _smaller_to_smallest(links: DataFrame) -> DataFrame:
    """Every node links itself and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("u").agg(F.min("v").alias("least"))
    others = links.join(smallest, "u").where("v > least").select(F.col("v").alias("u"), F.col("least").alias("v"))
    return others.union(smallest).distinct()


def _settled(links: DataFrame) -> bool:
    """Whether each node has one link at most and none that is linked to has its own."""
    ends = links.select(F.explode(F.array(F.struct("u", F.lit(1).alias("up")), F.struct(F.col("v").alias("u"), F.lit(0).alias("up")))).alias("e"))
    seen = ends.groupBy("e.u").agg(F.sum("e.up").alias("ups"), F.min("e.up").alias("least"))
    return seen.where("ups > 1 or (ups = 1 and least = 0)").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest node, for every node in columns ``a`` and ``b``.
    Links to oneself and repeated links are allowed; an empty table gives none."""
    stars = cut_lineage(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    while not _settled(stars):
        stars = cut_lineage(_smaller_to_smallest(_larger_to_smallest(stars)))
    roots = stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
