"""Intermediate tables in the shared folder, and row numbers for skewed groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.sources.workspace import new_workspace


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder below ``spark.checkpoint.dir`` and read it from there.

    Cuts the lineage: what follows rereads files that every executor can reach, so a
    lost executor never repeats the work behind them. Empty tables keep their columns.
    """
    path = new_workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, group: str, order: list[str], out: str) -> DataFrame:
    """Add ``out``: numbers from 0 without gaps within each value of ``group``.

    For few groups of any size (at most some thousands of distinct values). Each group is
    cut into slices by a hash of ``order``, in proportion to its share of all rows, so
    one group holding most rows is numbered by many tasks. Rows equal in ``order`` are
    interchangeable. ``df`` is read three times, twice for these columns only.
    """
    spark = df.sparkSession
    pieces = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    sizes = df.groupBy(F.col(group).alias("_g")).agg(F.count("*").alias("_rows"))
    total = sizes.agg(F.sum("_rows")).scalar()
    sizes = sizes.select("_g", F.ceil(F.col("_rows") * pieces / total).alias("_slices"))
    # One row per group, and below one row per group and slice: at most groups + 2 * partitions.
    data = df.join(F.broadcast(sizes), F.col(group).eqNullSafe(F.col("_g"))).withColumn(
        "_slice", F.pmod(F.xxhash64(*order), "_slices")).drop("_slices")
    before = Window.partitionBy("_g").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (data.groupBy("_g", "_slice").agg(F.count("*").alias("_n"))
              .select(F.col("_g").alias("_h"), F.col("_slice").alias("_s"),
                      F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    rank = F.row_number().over(Window.partitionBy("_g", "_slice").orderBy(*order)) - 1
    return (data.withColumn("_within", rank)
            .join(F.broadcast(starts), F.col("_g").eqNullSafe(F.col("_h")) & (F.col("_slice") == F.col("_s")))
            .withColumn(out, (F.col("_start") + F.col("_within")).cast("long"))
            .drop("_g", "_slice", "_within", "_h", "_s", "_start"))
