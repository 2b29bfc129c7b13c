"""The 14 per-window threat metrics, defined once for every summary kind.

A summary is computed in up to three phases so that fine windows can be merged
into coarse ones without re-reading events:

* ``partial_metrics`` aggregates events into a mergeable state: counts, the
  largest device name and the *set* of threat types;
* ``merge_metrics`` combines states (sums, max, set union);
* ``finalize_metrics`` turns a state into the table columns, deriving the
  threat percentage and the distinct threat-type count.

Distinct counts are exact: the set is carried, since neither the distinct count
nor the percentage can be summed.  ``size(collect_set(...))`` also works on
streams, where ``count_distinct`` is rejected.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlens.functions.schema import COUNT_METRICS, INDICATOR_METRICS, OUTCOME_METRICS

# Severity levels counted by the four severity columns, in column order.
SEVERITY_LEVELS: dict[str, str] = {
    "high_severity_count": "HIGH",
    "critical_severity_count": "CRITICAL",
    "medium_severity_count": "MEDIUM",
    "low_severity_count": "LOW",
}
# Outcomes counted from the result field.
OUTCOME_VALUES: dict[str, str] = {"blocked_count": "blocked", "allowed_count": "allowed"}

STATE_COUNTS: list[str] = ["total_events", "threat_count"] + COUNT_METRICS + OUTCOME_METRICS + INDICATOR_METRICS
THREAT_TYPE_SET = "threat_type_set"


@dataclass(frozen=True)
class IndicatorLabels:
    """Values that count as attack indicators.

    failed_login_count matches ``event_type``; malware_count and
    data_exfiltration_count match ``threat_type``.  The defaults are the labels
    the summary tables have always used; producers also send other spellings
    (``authentication``, ``malware_execution``), so callers may widen them.
    """

    failed_login: tuple[str, ...] = ("failed_login",)
    malware: tuple[str, ...] = ("malware",)
    exfiltration: tuple[str, ...] = ("data_exfiltration",)


DEFAULT_LABELS = IndicatorLabels()


def event_conditions(labels: IndicatorLabels = DEFAULT_LABELS) -> dict[str, Column]:
    """What an event must meet to be counted in each count column but total_events; null does not meet it."""
    return {
        "threat_count": F.col("threat_detected"),
        **{name: F.col("severity") == F.lit(level) for name, level in SEVERITY_LEVELS.items()},
        **{name: F.col("result") == F.lit(value) for name, value in OUTCOME_VALUES.items()},
        "failed_login_count": F.col("event_type").isin(list(labels.failed_login)),
        "malware_count": F.col("threat_type").isin(list(labels.malware)),
        "data_exfiltration_count": F.col("threat_type").isin(list(labels.exfiltration)),
    }


def event_counts(labels: IndicatorLabels = DEFAULT_LABELS) -> list[Column]:
    """What one event adds to each count of a window, 0 or 1."""
    conditions = {"total_events": F.lit(True), **event_conditions(labels)}
    return [F.when(conditions[name], 1).otherwise(0).cast("long").alias(name) for name in STATE_COUNTS]


def _counts(names: Iterable[str], labels: IndicatorLabels = DEFAULT_LABELS) -> list[Column]:
    conditions = event_conditions(labels)
    return [F.count_if(conditions[name]).alias(name) for name in names]


def indicator_metrics(labels: IndicatorLabels = DEFAULT_LABELS) -> list[Column]:
    """failed_login_count, malware_count, data_exfiltration_count as aggregate columns."""
    return _counts(INDICATOR_METRICS, labels)


def device_activity() -> list[Column]:
    """device_name (largest non-null, by code point) and total_events (every row)."""
    return [F.max("device_name").alias("device_name"), F.count(F.lit(1)).alias("total_events")]


def threat_share() -> list[Column]:
    """threat_count: rows with threat_detected true (null is not a threat).

    The percentage is derived after aggregation (:func:`threat_percentage`),
    since it cannot be merged.
    """
    return _counts(["threat_count"])


def severity_breakdown() -> list[Column]:
    """high_, critical_, medium_ and low_severity_count; other spellings count nowhere."""
    return _counts(SEVERITY_LEVELS)


def outcome_breakdown() -> list[Column]:
    """blocked_count and allowed_count from result; quarantined counts in neither."""
    return _counts(OUTCOME_VALUES)


def distinct_threat_types() -> list[Column]:
    """The set of non-null threat types, whatever threat_detected says; its size is unique_threat_types."""
    return [F.collect_set("threat_type").alias(THREAT_TYPE_SET)]


def partial_metrics(labels: IndicatorLabels = DEFAULT_LABELS) -> list[Column]:
    """Aggregate columns that summarize raw events into a mergeable state.

    Matches are exact (case and spaces matter).  A null ``threat_detected`` is
    not a threat.  Severity and outcome counts include non-threat events.
    """
    return (device_activity() + threat_share() + severity_breakdown() + outcome_breakdown()
            + indicator_metrics(labels) + distinct_threat_types())


def merge_metrics() -> list[Column]:
    """Aggregate columns that combine partial states of finer windows."""
    return (
        [F.max("device_name").alias("device_name")]
        + [F.sum(name).cast("long").alias(name) for name in STATE_COUNTS]
        + [F.array_distinct(F.flatten(F.collect_list(THREAT_TYPE_SET))).alias(THREAT_TYPE_SET)]
    )


def threat_percentage(threats: Column | str = "threat_count", total: Column | str = "total_events") -> Column:
    """threats / total * 100 as a double, dividing first; null when total is zero."""
    threats = F.col(threats) if isinstance(threats, str) else threats
    total = F.col(total) if isinstance(total, str) else total
    return F.try_divide(threats.cast("double"), total.cast("double")) * F.lit(100.0)


def finalize_metrics(state: DataFrame, extra: list[Column] | None = None) -> DataFrame:
    """Projects a state frame keyed by group and window to the 18 summary columns (plus ``extra``)."""
    return state.select(
        "customer_id", "device_id", "device_name", "window_start", "window_end",
        F.col("total_events").cast("long").alias("total_events"),
        F.col("threat_count").cast("long").alias("threat_count"),
        threat_percentage().alias("threat_percentage"),
        *[F.col(c).cast("long").alias(c) for c in COUNT_METRICS],
        F.size(THREAT_TYPE_SET).cast("long").alias("unique_threat_types"),
        *[F.col(c).cast("long").alias(c) for c in OUTCOME_METRICS + INDICATOR_METRICS],
        *(extra or []),
    )


def burst_flags(summary: DataFrame, min_threats: int = 3, duration: Column | None = None) -> DataFrame:
    """Adds session_duration_seconds (end - start unless given) and event_burst_detected."""
    if duration is None:
        duration = F.unix_micros("window_end") - F.unix_micros("window_start")
        duration = F.floor(duration / F.lit(1_000_000)).cast("long")
    return summary.withColumns({
        "session_duration_seconds": duration.cast("long"),
        "event_burst_detected": F.col("threat_count") >= F.lit(min_threats),
    })


def is_outlier(value: Column, n: Column, total: Column, squares: Column, deviations: int = 3, least: int = 2) -> Column:
    """Whether a count exceeds the mean of ``n`` earlier ones by more than some sample standard deviations.

    ``total`` and ``squares`` are the sums of the earlier counts and of their squares.  Both sides are compared squared
    and in whole numbers, so that a count exactly at the limit never passes; False with fewer than ``least`` earlier ones.
    """
    def whole(x: Column) -> Column:
        return x.cast("decimal(19,0)")

    above = whole(n * value - total)
    spread = whole(n * squares - total * total)
    return F.coalesce((n >= least) & (above > 0)
                      & (above * above * (n - 1).cast("decimal(10,0)") > F.lit(deviations ** 2).cast("decimal(10,0)") * n.cast("decimal(10,0)") * spread),
                      F.lit(False))
