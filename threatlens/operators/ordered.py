"""Running totals and maxima over one global order of all rows, without a task that holds them all.

Rows are dealt to ranges of the order, a task for each.  Every range then needs
one more thing from outside: the total of all ranges before it, which is a
running total over one row for each range.  Rows with equal order values share a
range, so the order should hardly tie; rows that tie a lot are aggregated first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threatlens.sources.storage import materialize

RANGE = "_range"


def over_all_before(df: DataFrame, order: list[Column], sums: dict[str, Column] | None = None,
                    maxima: dict[str, Column] | None = None) -> DataFrame:
    """Adds the sum or maximum of columns over all rows before each row in the order of ``order``.

    Both leave out nulls.  With nothing before a row its sums are 0 and its maxima null.
    """
    sums, maxima = sums or {}, maxima or {}
    values = {f"_v_{name}": value for name, value in {**sums, **maxima}.items()}
    ranged = materialize(df.withColumns(values).repartitionByRange(*order).withColumn(RANGE, F.spark_partition_id()),
                         df.sparkSession, "ranges")
    of_range = ranged.groupBy(RANGE).agg(*[F.sum(f"_v_{n}").alias(f"_r_{n}") for n in sums],
                                         *[F.max(f"_v_{n}").alias(f"_r_{n}") for n in maxima])
    ranges = Window.orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)  # as many rows as there were tasks
    before = of_range.select(RANGE, *[F.sum(f"_r_{n}").over(ranges).alias(f"_b_{n}") for n in sums],
                             *[F.max(f"_r_{n}").over(ranges).alias(f"_b_{n}") for n in maxima])
    rows = Window.partitionBy(RANGE).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0)
    found = {n: F.coalesce(F.sum(f"_v_{n}").over(rows), zero) + F.coalesce(F.col(f"_b_{n}"), zero) for n in sums}
    found |= {n: F.greatest(F.max(f"_v_{n}").over(rows), F.col(f"_b_{n}")) for n in maxima}
    return ranged.join(before, RANGE).withColumns(found).select(*df.columns, *found)


def numbered(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Adds each row's position in the order of ``order``, from 0."""
    return over_all_before(df, order, sums={name: F.lit(1).cast("bigint")})
