"""Ordered frames over a device's rows (previous row, trailing statistics) without hot tasks.

``Window.partitionBy(device)`` sends every row of a device to one task, and one
busy device may hold a large share of all rows.  Instead, rows are numbered in
two levels and regrouped into fixed-size blocks:

1. rows are numbered inside (group, time bucket), a bucket being a day by default;
2. per-bucket counts are turned into running offsets per group (one small row per
   bucket), giving each row its global position in the group's order;
3. rows are cut into blocks of ``block_rows`` positions, and the last ``halo``
   rows of each block are copied into the next block, so that every frame of up
   to ``halo`` preceding rows is complete inside one block.

Each task then holds at most ``block_rows + halo`` rows, whatever the skew.
The bucket must be monotone in the ordering (the first order column floored).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

DAY_MICROS = 86_400 * 1_000_000


def day_bucket(time_col: str) -> Column:
    """Epoch day number of a timestamp column: the default bucket."""
    return F.floor(F.unix_micros(F.col(time_col)) / F.lit(DAY_MICROS))


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null matches null; keeps the left key columns."""
    renamed = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"__r_{k}" for k in keys])


def with_positions(df: DataFrame, partition_cols: list[str], order_cols: list[Column],
                   bucket: Column, weight: str | None = None) -> DataFrame:
    """Adds ``_pos``: 1-based position of each row in its group's order.

    With ``weight``, ``_pos`` is instead the running total of that column up to
    and including the row (a row standing for ``weight`` underlying rows).
    """
    df = df.withColumn("_bucket", bucket)
    local = Window.partitionBy(*partition_cols, "_bucket").orderBy(*order_cols)
    if weight is None:
        df = df.withColumn("_rn", F.row_number().over(local))
        size = F.count(F.lit(1))
    else:
        df = df.withColumn("_rn", F.sum(weight).over(local.rowsBetween(Window.unboundedPreceding,
                                                                        Window.currentRow)))
        size = F.sum(weight)
    counts = df.groupBy(*partition_cols, "_bucket").agg(size.alias("_n"))
    before = (Window.partitionBy(*partition_cols).orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(*partition_cols, "_bucket",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    out = null_safe_join(df, offsets, partition_cols + ["_bucket"])
    return out.withColumn("_pos", F.col("_offset") + F.col("_rn")).drop("_rn", "_offset", "_bucket")


def over_preceding(df: DataFrame, partition_cols: list[str], order_cols: list[Column],
                   columns: dict[str, Callable[[WindowSpec], Column]], halo: int,
                   bucket: Column, block_rows: int = 4096) -> DataFrame:
    """Adds window columns whose frames reach at most ``halo`` rows back.

    ``columns`` maps a new column name to a function of a window spec (ordered
    by position inside a block), e.g. ``lambda w: F.lag("x").over(w)``.
    """
    if not 0 < halo < block_rows:
        raise ValueError("halo must be positive and smaller than block_rows")
    pos = with_positions(df, partition_cols, order_cols, bucket)
    block = F.floor((F.col("_pos") - 1) / F.lit(block_rows))
    edge = ((F.col("_pos") - 1) % F.lit(block_rows)) >= F.lit(block_rows - halo)
    home = F.struct(block.alias("b"), F.lit(True).alias("home"))
    copy = F.struct((block + 1).alias("b"), F.lit(False).alias("home"))
    placed = (pos.withColumn("_place", F.explode(F.when(edge, F.array(home, copy)).otherwise(F.array(home))))
              .withColumn("_block", F.col("_place.b"))
              .withColumn("_home", F.col("_place.home"))
              .drop("_place"))
    w = Window.partitionBy(*partition_cols, "_block").orderBy("_pos")
    out = placed.withColumns({name: fn(w) for name, fn in columns.items()})
    return out.where(F.col("_home")).drop("_block", "_home", "_pos")


def previous_value(df: DataFrame, partition_cols: list[str], order_cols: list[Column], value: str,
                   name: str, bucket: Column, block_rows: int = 4096) -> DataFrame:
    """Adds ``name``: ``value`` of the preceding row in the group's order (null for the first)."""
    return over_preceding(df, partition_cols, order_cols, {name: lambda w: F.lag(value).over(w)},
                          halo=1, bucket=bucket, block_rows=block_rows)
