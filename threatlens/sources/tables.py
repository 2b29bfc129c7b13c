"""Raw and summary tables: create, append (stream or batch) and read with partition pruning.

A target is either a catalog table name (``catalog.db.table``, for Iceberg or
other catalog formats) or a folder path (Parquet by default).  Raw tables are
partitioned by event year, month and day; summary tables by customer.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from threatlens.functions.schema import DATE_PARTITION_COLUMNS


def is_path(target: str) -> bool:
    return "/" in target or ":" in target


def ensure_table(spark: SparkSession, name: str, schema: T.StructType, partition_cols: list[str],
                 format: str = "iceberg") -> None:
    """Creates the namespace and table of a catalog target when absent."""
    parts = name.split(".")
    if len(parts) > 1:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {'.'.join(parts[:-1])}")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts_sql = f" PARTITIONED BY ({', '.join(partition_cols)})" if partition_cols else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING {format}{parts_sql}")


def with_trigger(writer, trigger: str | None):
    if trigger in (None, "available_now"):
        return writer.trigger(availableNow=True)
    if trigger == "once":
        return writer.trigger(once=True)
    return writer.trigger(processingTime=trigger)


def append_stream(df: DataFrame, target: str, checkpoint: str, partition_cols: list[str],
                  trigger: str | None = "30 seconds", format: str = "parquet",
                  query_name: str | None = None) -> StreamingQuery:
    """Appends a streaming frame to a table, one commit per micro-batch, from ``checkpoint``.

    For a catalog target the table is created first when absent.  Reusing the
    checkpoint resumes from the committed offsets and window state.
    """
    writer = (df.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
              .partitionBy(*partition_cols))
    if query_name:
        writer = writer.queryName(query_name)
    writer = with_trigger(writer, trigger)
    if is_path(target):
        return writer.format(format).start(target)
    ensure_table(df.sparkSession, target, df.schema, partition_cols, format)
    if format == "iceberg":
        writer = writer.option("fanout-enabled", "true")
    return writer.toTable(target)


def write_raw_events(raw: DataFrame, target: str, checkpoint: str, trigger: str | None = "30 seconds",
                     format: str = "parquet") -> StreamingQuery:
    """Appends a raw event stream, partitioned by event year, month and day."""
    return append_stream(raw, target, checkpoint, DATE_PARTITION_COLUMNS, trigger, format)


def spread_by(df: DataFrame, column: str, spread: int | None, salt_col: str = "device_id") -> DataFrame:
    """Routes rows so each value of ``column`` is written by at most ``spread`` tasks.

    Without it every task writes one file per value it holds (tasks x values
    small files per batch); routing by the value alone would put a hot value
    in one task.  The salt is a hash of ``salt_col``.
    """
    if not spread:
        return df
    salt = F.pmod(F.xxhash64(F.col(salt_col)), F.lit(int(spread)))
    return df.repartition(F.col(column), salt)


def rebalanced(df: DataFrame, columns: list[str]) -> DataFrame:
    """Routes rows by ``columns`` for a partitioned batch write, leaving task sizes to adaptive execution.

    Adaptive execution merges small routes and splits a large one (a busy date
    or customer) into tasks of the advisory partition size, so each output
    partition gets a few files of a useful size however the rows are skewed,
    instead of one file per input task and partition value.  Streaming
    micro-batches are not re-planned adaptively; streams use :func:`spread_by`.
    """
    return df.hint("rebalance", *columns)


def write_partitioned(df: DataFrame, target: str, partition_cols: list[str], mode: str = "errorifexists",
                      format: str = "parquet") -> None:
    """Batch write of a folder partitioned by ``partition_cols``, rebalanced first."""
    rebalanced(df, partition_cols).write.mode(mode).format(format).partitionBy(*partition_cols).save(target)


# Stored beside the columns of a summary: a folder named after a customer cannot tell an empty id from a null one.
EMPTY_CUSTOMER = "customer_id_is_empty"


def write_summary(summary: DataFrame, target: str, checkpoint: str | None = None,
                  trigger: str | None = "30 seconds", format: str = "parquet",
                  replace: bool = False, spread: int | None = 4) -> StreamingQuery | None:
    """Appends summary rows partitioned by customer; a stream emits each window once, when closed.

    A stream that aggregates routes rows so that each customer is written by at
    most ``spread`` tasks per micro-batch.  A batch write, and with ``spread=None``
    that of a stream without state, is rebalanced by customer: adaptive execution
    gives a busy customer as many tasks as its rows need.  In batch,
    ``replace=True`` overwrites the table instead of appending.  Read the table
    with :func:`read_summary`.
    """
    if format != "iceberg":
        summary = summary.withColumn(EMPTY_CUSTOMER, F.col("customer_id").eqNullSafe(""))
    if summary.isStreaming:
        summary = spread_by(summary, "customer_id", spread) if spread else rebalanced(summary, ["customer_id"])
        if checkpoint is None:
            raise ValueError("a streaming summary needs a checkpoint location")
        return append_stream(summary, target, checkpoint, ["customer_id"], trigger, format)
    writer = (rebalanced(summary, ["customer_id"]).write.mode("overwrite" if replace else "append")
              .partitionBy("customer_id").format(format))
    if is_path(target):
        writer.save(target)
    else:
        writer.saveAsTable(target)
    return None


def write_at_once(spark: SparkSession, writes: list[Callable[[], None]]) -> None:
    """Runs independent writes of small tables side by side, so that their jobs share the cluster; raises the first failure."""
    with ThreadPoolExecutor(max(1, len(writes))) as pool:
        for done in [pool.submit(inheritable_thread_target(spark)(write)) for write in writes]:
            done.result()


def append_batch(df: DataFrame, target: str, partition_cols: list[str] | None = None,
                 format: str = "parquet") -> tuple[DataFrame, int]:
    """Appends a frame (creating the table when absent), then reads it back and counts its rows."""
    writer = (rebalanced(df, partition_cols) if partition_cols else df).write.mode("append").format(format)
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    spark = df.sparkSession
    if is_path(target):
        writer.save(target)
        back = spark.read.format(format).schema(df.schema).load(target)
    else:
        writer.saveAsTable(target)
        back = spark.table(target)
    return back, back.count()


def read_table(spark: SparkSession, target: str, schema: T.StructType | None = None,
               format: str = "parquet") -> DataFrame:
    """A table by catalog name or path (with its declared schema when given)."""
    if not is_path(target):
        return spark.table(target)
    reader = spark.read.format(format)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(target)


def read_summary(spark: SparkSession, target: str, columns: T.StructType, customer_id: str | None = None,
                 format: str = "parquet", stream: bool = False) -> DataFrame:
    """A table of :func:`write_summary` with the declared ``columns``, in their order.

    With ``customer_id``, only that customer's partition is read.  With ``stream``, rows come as they are appended to a folder.
    """
    if format == "iceberg":
        rows = read_table(spark, target, format=format)
        return (rows if customer_id is None else rows.where(F.col("customer_id") == customer_id)).select(columns.names)
    stored = T.StructType([*columns.fields, T.StructField(EMPTY_CUSTOMER, T.BooleanType())])
    rows = spark.readStream.schema(stored).format(format).load(target) if stream else read_table(spark, target, stored, format)
    if customer_id is not None:
        rows = rows.where(F.col("customer_id") == customer_id if customer_id else F.col(EMPTY_CUSTOMER))
    named = F.when(F.col(EMPTY_CUSTOMER), F.lit("")).otherwise(F.col("customer_id"))
    return rows.withColumn("customer_id", named).select(columns.names)


def date_partition_filter(dates: list[dt.date] | tuple[dt.date, dt.date]) -> Column:
    """Predicate on event_year/event_month/event_day selecting the given dates (or an inclusive range)."""
    if isinstance(dates, tuple) and len(dates) == 2 and dates[0] <= dates[1]:
        start, end = dates
        days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    else:
        days = list(dates)
    cond = F.lit(False)
    for d in days:
        cond = cond | ((F.col("event_year") == d.year) & (F.col("event_month") == d.month)
                       & (F.col("event_day") == d.day))
    return cond


def read_raw_events(spark: SparkSession, target: str, customer_id: str | None = None,
                    dates=None, schema: T.StructType | None = None, format: str = "parquet") -> DataFrame:
    """Raw events of one customer and/or event dates.

    The date filter is on the partition columns, so other dates are never read;
    a filter on the event time alone would prune nothing.
    """
    df = read_table(spark, target, schema, format)
    if dates is not None:
        df = df.where(date_partition_filter(dates))
    if customer_id is not None:
        df = df.where(F.col("customer_id") == F.lit(customer_id))
    return df
