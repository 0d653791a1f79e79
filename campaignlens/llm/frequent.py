"""The most frequent rows of a count table, as a bounded result."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HIGHEST = 100_000  # counts from here on are told apart no further when the edge is sought


def most_frequent(counts: DataFrame, limit: int, per: str) -> DataFrame:
    """Rows whose column ``n`` is largest, at most ``limit`` for each value of ``per``; rows that tie at the edge
    stay out together.

    The edge comes from how many rows have each count, so tasks don't send their own top rows to the
    driver.  ``counts`` is read twice and should be stored.
    """
    sizes = counts.groupBy(per, F.least("n", F.lit(HIGHEST)).alias("n")).count().collect()
    edge, taken = {}, {}
    for value, n, rows in sorted(map(tuple, sizes), key=lambda size: -size[1]):
        taken[value] = taken.get(value, 0) + rows
        edge.setdefault(value, HIGHEST + 1)
        if taken[value] <= limit:
            edge[value] = n
    if not edge:
        return counts
    edges = F.create_map(*[F.lit(x) for pair in edge.items() for x in pair])
    return counts.where(F.col("n") >= edges[F.col(per)])
