"""A table laid out so that a lookup by any of several columns reads a small share of its files.

Every column's values are cut into ranges of about equal row counts, and a file holds
one range of each column.  With n files and two columns, a value lies in about the
square root of n files.  The smallest and largest value of every file are recorded
beside the data, so a lookup opens no other file.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.operators.ordered import over_all_before
from threatlens.operators.sequence import null_safe_join
from threatlens.sources.tables import write_partitioned

ROWS_IN_FILE = 2_000_000
LEAST_FILES = 64


def value_ranges(rows: DataFrame, column: str, ranges: int, total: int) -> DataFrame:
    """(column, <column>_range) for every value: its place among ``ranges`` ranges with about equal row counts, null last."""
    counts = rows.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    placed = over_all_before(counts, [F.col(column).asc_nulls_last()], sums={"_before": F.col("_n")})
    return placed.select(column, F.floor(F.col("_before") * ranges / total).cast("int").alias(f"{column}_range"))


def write_for_lookups(rows: DataFrame, target: str, columns: list[str], rows_in_file: int = ROWS_IN_FILE) -> None:
    """Writes all rows to ``target/rows`` and each file's smallest and largest values to ``target/files``."""
    total = rows.count()
    ranges = math.ceil(max(LEAST_FILES, total / rows_in_file) ** (1 / len(columns)))
    placed = rows
    for column in columns:
        placed = null_safe_join(placed, value_ranges(rows, column, ranges, max(1, total)), [column])
    write_partitioned(placed, f"{target}/rows", [f"{column}_range" for column in columns])
    written = rows.sparkSession.read.schema(rows.schema).parquet(f"{target}/rows")
    bounds = [f(column).alias(f"{name}_{column}") for column in columns for name, f in (("least", F.min), ("most", F.max))]
    (written.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("rows"), *bounds)
     .write.parquet(f"{target}/files"))


def look_up(spark: SparkSession, target: str, column: str, value: str, like: DataFrame) -> DataFrame:
    """The rows of a table of :func:`write_for_lookups` with a value, reading only files that can hold it."""
    found = spark.read.parquet(f"{target}/files").where(F.lit(value).between(F.col(f"least_{column}"), F.col(f"most_{column}")))
    files = [row.file for row in found.select("file").collect()]  # Spark's driver lists the files of a scan anyway
    if not files:
        return spark.createDataFrame([], like.schema)
    return spark.read.schema(like.schema).parquet(*files).where(F.col(column) == value).select(like.columns)


def lookup_costs(spark: SparkSession, target: str, columns: list[str]) -> DataFrame:
    """For every value of the columns: rows that have it, files that a lookup reads, and files of the table.

    Files whose range holds a value are those that begin at or before it less those that end before it, which are two
    running totals over values and file borders in one order.
    """
    files = spark.read.parquet(f"{target}/files")
    rows = spark.read.parquet(f"{target}/rows")
    marks = None
    for column in columns:
        name, zero = F.lit(column).alias("lookup_column"), F.lit(0)
        least, most = F.col(f"least_{column}"), F.col(f"most_{column}")
        values = (rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("lookup_value"))
                  .agg(F.count(F.lit(1)).alias("matching_rows")))
        own = (values.select(name, "lookup_value", F.lit(1).alias("place"), "matching_rows", zero.alias("open"))
               .union(files.where(least.isNotNull()).select(name, least, zero, F.lit(None), F.lit(1)))
               .union(files.where(most.isNotNull()).select(name, most, F.lit(2), F.lit(None), F.lit(-1))))
        marks = own if marks is None else marks.union(own)
    order = [F.col("lookup_column"), F.col("lookup_value"), F.col("place")]
    counted = over_all_before(marks, order, sums={"files_to_read": F.col("open")}).where(F.col("place") == 1)
    return counted.select("lookup_column", "lookup_value", "matching_rows", "files_to_read",
                          F.lit(files.count()).cast("bigint").alias("files_total"))
