"""Every job with a SQL statement of its result returns the same rows as DuckDB does."""

import pytest

from tests.support import assert_same_rows, data_dir
from threatlens.plans import ingest_jobs, jobs
from threatlens.plans import sql_equivalents as S

# Columns holding the wall-clock write time, which no SQL statement can repeat.
WRITE_TIME = {"land_raw_events_with_lineage": ["processing_timestamp"], "land_raw_events_plain": ["processing_time"]}

NAMES = sorted(n.lower() for n in dir(S) if n.isupper() and not n.startswith("_"))


def job(name):
    return getattr(jobs, name, None) or getattr(ingest_jobs, name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    df = job(name)(spark, folder).drop(*WRITE_TIME.get(name, []))
    assert_same_rows(df, getattr(S, name.upper()), folder)


def test_busy_queries_are_not_empty(spark):
    folder = data_dir("sf0.01")
    for name in ["tumbling_summary_5min", "gap_session_summary", "incident_timeline", "device_risk_from_events",
                 "insider_threats_from_sessions", "escalating_threats_from_events", "threat_spikes"]:
        assert job(name)(spark, folder).count() > 0, name
