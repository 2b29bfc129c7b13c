"""Upkeep of append-only raw tables: as-of views, schema evolution and compaction.

These restate table-format features for plain Parquet tables: a table "as of"
an instant is the rows processed by then; a new column is added by appending
rows that carry it and reading with the widened schema (older rows read null);
compaction rewrites rows into a *new* location with fewer, larger files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threatlens.operators.relational import instant
from threatlens.sources.tables import is_path


def events_as_of(raw: DataFrame, as_of, processed_col: str = "processing_timestamp") -> DataFrame:
    """The raw table as it stood at ``as_of``: rows already processed by then."""
    return raw.where(F.col(processed_col) <= instant(as_of))


def widened_schema(base: T.StructType, extra: T.StructType) -> T.StructType:
    """``base`` followed by the fields of ``extra`` it lacks."""
    have = {f.name for f in base.fields}
    return T.StructType(base.fields + [f for f in extra.fields if f.name not in have])


def append_with_new_columns(rows: DataFrame, target: str, format: str = "parquet") -> DataFrame:
    """Appends rows that may carry new columns, matching columns by name; returns the table after.

    A catalog table gets ``ALTER TABLE ... ADD COLUMNS`` and a by-name append.
    A folder table gets the rows appended and is read back with the widened
    schema, so earlier rows read the new columns as null.
    """
    spark = rows.sparkSession
    if not is_path(target):
        existing = spark.table(target).schema
        added = [f for f in rows.schema.fields if f.name not in {x.name for x in existing.fields}]
        if added:
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in added)
            spark.sql(f"ALTER TABLE {target} ADD COLUMNS ({cols})")
        rows.writeTo(target).append()
        return spark.table(target)
    existing = spark.read.format(format).load(target).schema
    schema = widened_schema(existing, rows.schema)
    aligned = rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                            for f in schema.fields])
    aligned.write.mode("append").format(format).save(target)
    return spark.read.format(format).schema(schema).load(target)


def compact_table(rows: DataFrame, target: str, partition_cols: list[str], order_cols: list[str],
                  files: int | None = None, max_records_per_file: int = 5_000_000,
                  format: str = "parquet") -> DataFrame:
    """Rewrites rows into a new location with few files per partition; returns the rows read back.

    Rows are range-partitioned on the partition columns and then ``order_cols``,
    so a large partition spreads over several tasks (and files) while each task
    writes only a few partitions; ``max_records_per_file`` bounds file size.
    The source is left untouched and the rows are unchanged.
    """
    ranged = (rows.repartitionByRange(files, *partition_cols, *order_cols) if files
              else rows.repartitionByRange(*partition_cols, *order_cols))
    (ranged.sortWithinPartitions(*partition_cols, *order_cols)
     .write.mode("errorifexists").format(format).option("maxRecordsPerFile", max_records_per_file)
     .partitionBy(*partition_cols).save(target))
    return rows.sparkSession.read.format(format).schema(rows.schema).load(target)
