"""Contiguous shards of near-equal byte size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldqc.llm.texts import stored


def shard_by_bytes(sizes: DataFrame, shards: int, order: str = "doc_id", size: str = "size") -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard).

    Rows are ordered by ``order`` over the whole table and cut at equal byte
    targets: a row goes to the shard its middle byte falls in, so shards differ
    by at most the size of one row. The table is range-partitioned once; the
    global running size is the total of the partitions before plus the running
    size within one. Only one total per partition meets in one task.

    Null order keys come first, equal keys in any order. Null or negative
    sizes count as 0; when all sizes are 0 every row goes to shard 0. An
    empty table gives an empty result. Other columns pass through, so keep
    ``sizes`` narrow; the added names replace columns of the same name.
    """
    names = [c for c in sizes.columns if c not in ("shard", "slot")]
    row = F.struct(*[sizes[c] for c in names]).alias("row")
    ranged = stored(
        sizes.select(row, sizes[order].alias("key"), F.greatest(F.coalesce(sizes[size], F.lit(0)), F.lit(0)).cast("long").alias("bytes"))
        .repartitionByRange("key").withColumn("part", F.spark_partition_id()))

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    totals = ranged.groupBy("part").agg(F.sum("bytes").alias("b"), F.count(F.lit(1)).alias("n")).select(
        "part",
        F.coalesce(F.sum("b").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before"),
        F.greatest(F.sum("b").over(everything), F.lit(1)).alias("total"))

    within = Window.partitionBy("part").orderBy("key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (
        ranged.withColumns({"run": F.sum("bytes").over(within), "nth": F.row_number().over(within)})
        # One row per range partition: bounded by the number of partitions.
        .join(F.broadcast(totals), "part")
        .withColumn("middle", 2 * (F.col("bytes_before") + F.col("run")) - F.col("bytes"))
        .select("row", (F.col("rows_before") + F.col("nth")).alias("nth"),
                F.least(F.lit(shards - 1), F.expr(f"middle * {shards} div (2 * total)")).cast("int").alias("shard")))
    starts = placed.groupBy("shard").agg(F.min("nth").alias("first"))
    return placed.join(F.broadcast(starts), "shard").select(
        "row.*", "shard", (F.col("nth") - F.col("first")).alias("slot"))
