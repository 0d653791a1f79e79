"""Find the rows whose key may occur again, so that all others can stay where they are.

Most rows are the only one of their key, so bringing every key's rows together moves nearly all rows for nothing.
Here only a hash of each key moves.  Hashes that occur again set bits that every task gets.  A row whose bit is not
set is the only one of its key.  Keys can share a bit, so rows with a set bit must still be compared with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.functions.lineage import cut_lineage

MAP_BITS = 1 << 15  # of one bitmap as Spark makes them
MOST_BITS = 1 << 28  # 32 MB in all; with very many rows more keys share a bit
TASK_HASHES = 500_000  # counted by one task, about


class RepeatedKeys:
    """The keys (columns ``key``) that occur more than once in ``keys``, nulls being equal, and few others."""

    def __init__(self, keys: DataFrame, key: tuple[str, ...]):
        self.key, self.bits, rows = key, MAP_BITS, keys.count()
        while self.bits < min(2 * rows, MOST_BITS):
            self.bits *= 2
        # Hashes are shuffled before they are counted: nearly all differ, so counting them earlier would only take memory.
        hashes = keys.select(F.xxhash64(*key).alias("_hash")).repartition(rows // TASK_HASHES + 1, "_hash")
        again = hashes.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
        place = F.pmod("_hash", F.lit(self.bits)) + 1  # the bitmap functions count from 1
        maps = again.groupBy((F.bitmap_bucket_number(place) - 1).alias("_map")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_bytes"))
        # As an array of longs, a bitmap is read in place.
        word = lambda i: F.conv(F.hex(F.substring("_bytes", i * 8 + 1, F.lit(8))), 16, -10).cast("long")
        self.maps = cut_lineage(maps.select("_map", F.transform(F.sequence(F.lit(0), F.lit(MAP_BITS // 64 - 1)), word).alias("_words")))

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """``rows`` that are the only one of their key, and those that may not be."""
        place = F.pmod(F.xxhash64(*self.key), F.lit(self.bits))
        placed = rows.withColumns({"_map": F.call_function("div", place, F.lit(MAP_BITS)), "_bit": (place % MAP_BITS).cast("int")})
        word = F.get("_words", F.call_function("div", F.col("_bit"), F.lit(64)).cast("int"))
        is_set = F.getbit(word, (F.col("_bit") % 64).bitwiseXOR(F.lit(56))) == 1  # a word's first byte is its highest
        marked = placed.join(F.broadcast(self.maps), "_map", "left").withColumn("_again", F.coalesce(is_set, F.lit(False)))
        return marked.where(~F.col("_again")).select(*rows.columns), marked.where("_again").select(*rows.columns)
