"""Checks of what was landed and stored: lost and repeated records, windows that lose late events, wrong summary rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlens.functions.metrics import STATE_COUNTS
from threatlens.functions.schema import GROUP_KEYS
from threatlens.operators.ingest import parse_valid_events
from threatlens.operators.ordered import over_all_before
from threatlens.operators.windows import MICROS, timed_events
from threatlens.sources.storage import materialize

SUMMARY_KEYS = [*GROUP_KEYS, "window_start", "window_end", "window_duration_minutes"]
SUMMARY_COUNTS = [*STATE_COUNTS, "unique_threat_types"]


def offset_findings(raw: DataFrame) -> DataFrame:
    """Runs of consecutive offsets of a topic partition that never landed ('missing') or landed more than once ('repeated').

    Each partition is judged from its smallest to its largest landed offset.  In the order of partition and offset, a
    row's offset less its position is the same all along a run, so runs are groups, however long.  The gap between two
    runs lies where the last position of one comes just before the first position of the other.
    """
    again = F.col("n") > 1
    landed = (raw.where(F.col("kafka_partition").isNotNull() & F.col("kafka_offset").isNotNull())
              .groupBy("kafka_partition", "kafka_offset").agg(F.count(F.lit(1)).alias("n")))
    placed = over_all_before(landed, [F.col("kafka_partition"), F.col("kafka_offset")],
                             sums={"place": F.lit(1), "repeats": again.cast("int")})
    parts = materialize(
        placed.groupBy("kafka_partition", (F.col("kafka_offset") - F.col("place")).alias("run"),
                       F.when(again, F.col("kafka_offset") - F.col("repeats")).alias("repeated_run"))
        .agg(F.min("kafka_offset").alias("first_offset"), F.max("kafka_offset").alias("last_offset"),
             F.min("place").alias("first_place"), F.max("place").alias("last_place"), F.sum(F.col("n") - 1).alias("extra_rows")),
        raw.sparkSession, "offset_runs")
    runs = parts.groupBy("kafka_partition", "run").agg(
        F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"),
        F.min("first_place").alias("first_place"), F.max("last_place").alias("last_place"))
    earlier = runs.select("kafka_partition", (F.col("last_place") + 1).alias("first_place"), (F.col("last_offset") + 1).alias("gap"))
    missing = runs.join(earlier, ["kafka_partition", "first_place"]).select(
        "kafka_partition", F.lit("missing").alias("finding"), F.col("gap").alias("first_offset"),
        (F.col("first_offset") - 1).alias("last_offset"), F.lit(0).cast("bigint").alias("extra_rows"))
    repeated = parts.where(F.col("repeated_run").isNotNull()).select(
        "kafka_partition", F.lit("repeated").alias("finding"), "first_offset", "last_offset", "extra_rows")
    return missing.unionByName(repeated)


def windows_losing_events(envelopes: DataFrame, delay_seconds: int = 5, minutes: int = 5) -> DataFrame:
    """Fixed windows of which a live summary loses events under a lateness bound, and the bound that would keep them all.

    Records are taken in order of their broker time.  An event meets a watermark: the latest event time among records
    with an earlier broker time, less the bound.  It is lost if its window ends at or before that.  Records that arrived
    at one instant are aggregated first, so the order has one row for each instant.
    """
    window = F.window("event_time", f"{int(minutes)} minutes")
    events = timed_events(parse_valid_events(envelopes.select("value", F.col("timestamp").alias("arrival"))))
    counts = materialize(
        events.groupBy("arrival", *GROUP_KEYS, window.alias("w"))
        .agg(F.count(F.lit(1)).alias("events"), F.count_if("threat_detected").alias("threats"), F.max("event_time").alias("newest"))
        .select("arrival", *GROUP_KEYS, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "events", "threats", "newest"), envelopes.sparkSession, "arrivals")
    instants = counts.groupBy("arrival").agg(F.max("newest").alias("newest"))
    seen = over_all_before(instants, [F.col("arrival")], maxima={"newest_before": F.col("newest")}).drop("newest")
    behind = F.unix_micros("newest_before") - F.unix_micros("window_end")
    lost = F.coalesce(behind >= F.lit(delay_seconds * MICROS), F.lit(False))
    return (counts.join(seen, "arrival", "left")
            .groupBy(*GROUP_KEYS, "window_start", "window_end")
            .agg(F.sum("events").alias("total_events"), F.coalesce(F.sum(F.when(lost, F.col("events"))), F.lit(0)).alias("lost_events"),
                 F.coalesce(F.sum(F.when(lost, F.col("threats"))), F.lit(0)).alias("lost_threats"), F.max(behind).alias("behind"))
            .where(F.col("lost_events") > 0)
            .withColumn("needed_delay_seconds", F.floor(F.col("behind") / F.lit(MICROS)) + 1).drop("behind"))


def summary_findings(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Where stored fixed-window summaries differ from the expected ones, the first finding that applies to a window.

    'missing': expected but not stored; 'unfounded': stored but not expected; 'wrong': a stored row has another count;
    'repeated': stored more than once, each time rightly.  Null ids match null.  Names and percentages aren't compared.
    Both tables are stacked and grouped once: all stored rows are right if the smallest and the largest equal the
    expected one, column by column from the first that differs.
    """
    counts = F.struct(*[F.col(c).cast("bigint").alias(c) for c in SUMMARY_COUNTS])
    both = (stored.select(*SUMMARY_KEYS, counts.alias("stored"), F.lit(None).cast(_counts_type()).alias("expected"))
            .unionByName(expected.select(*SUMMARY_KEYS, F.lit(None).cast(_counts_type()).alias("stored"), counts.alias("expected"))))
    grouped = both.groupBy(*SUMMARY_KEYS).agg(
        F.count("stored").alias("stored_rows"), F.min("stored").alias("least"), F.max("stored").alias("most"),
        F.max("expected").alias("expected"))
    right = F.col("least").eqNullSafe(F.col("expected")) & F.col("most").eqNullSafe(F.col("expected"))
    finding = (F.when(F.col("stored_rows") == 0, "missing").when(F.col("expected").isNull(), "unfounded")
               .when(~right, "wrong").when(F.col("stored_rows") > 1, "repeated"))
    return grouped.withColumn("finding", finding).where(F.col("finding").isNotNull()).select(
        *SUMMARY_KEYS, "finding", "stored_rows", F.coalesce("expected.total_events", F.lit(0)).alias("expected_events"),
        F.coalesce("expected.threat_count", F.lit(0)).alias("expected_threats"))


def _counts_type() -> str:
    return "struct<" + ",".join(f"{c}:bigint" for c in SUMMARY_COUNTS) + ">"
