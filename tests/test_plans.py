"""What the plans of time-limited and sequence reports read."""

import pytest

from threatlens.plans import jobs
from tests.support import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [jobs.current_threat_levels_from_events, jobs.device_risk_from_events,
                                 jobs.multi_window_alerts_from_events, jobs.incident_reports_from_sessions])
def test_recent_reports_push_their_time_range_into_the_scan(spark, job):
    assert "GreaterThanOrEqual(timestamp,2026-03-2" in plan(job(spark, data_dir("sf0.001")))


@pytest.mark.parametrize("job", [jobs.threat_spikes_from_events, jobs.escalating_threats_from_events])
def test_sequence_reports_aggregate_the_events_once(spark, job):
    assert "endpoint_events" not in plan(job(spark, data_dir("sf0.001")))
