"""Forecasting queries against their SQL statements at sf0.01 and on the odd tables."""

import os

import pytest

from photonflow.plans import forecasting as fc
from tests.compare import assert_same

QUERIES = [
    "read_readings", "dedupe_readings", "duplicate_keys", "validate_readings", "lag_features",
    "lead_targets", "align_shifts", "select_window_columns", "trim_edges", "supervised_windows",
    "single_series_windows", "cross_variable_windows", "long_horizon_windows", "sample_exact", "holdout",
    "pack_inputs_targets", "to_sequences", "split_shapes", "forecast_dataset", "last_value_forecast",
    "baseline_mae", "readings_gap_profile", "hourly_series",
]


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql(spark, sf001, name):
    df = getattr(fc, name)(spark, sf001)
    assert_same(df, sf001, getattr(fc, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["dedupe_readings", "validate_readings", "supervised_windows", "sample_exact", "readings_gap_profile", "hourly_series"])
def test_odd_tables(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    df = getattr(fc, name)(spark, odd)
    assert_same(df, odd, getattr(fc, name.upper() + "_SQL"))


def test_forecaster_queries_cover_the_holdout(spark, sf0001, monkeypatch):
    """Two epochs are enough to check which rows are forecast and how the errors add up."""
    monkeypatch.setattr(fc, "EPOCHS", 2)
    steps = fc.forecast_vs_actual(spark, sf0001).collect()
    held_out = {(r.site_id, r.cmi_ts, i, y) for r in fc.forecast_dataset(spark, sf0001).where("split = 'test'").collect()
                for i, y in enumerate(r.y)}
    assert {(r.site_id, r.cmi_ts, r.step, r.actual) for r in steps} == held_out and len(steps) == len(held_out)
    mae = fc.forecast_mae(spark, sf0001).first()
    assert mae.points == len(steps)
    assert abs(mae.mae - sum(r.abs_error for r in steps) / len(steps)) < 1e-3 * mae.mae
    sites = fc.per_site_forecasters(spark, sf0001).collect()
    assert sites and all(len(r.yhat) == len(r.y) == 2 for r in sites)
    assert len({(r.site_id, r.cmi_ts) for r in sites}) == len(sites)


def test_errors_by_hour_add_up_to_the_baseline(spark, sf0001, monkeypatch):
    monkeypatch.setattr(fc, "EPOCHS", 2)
    rows = fc.residual_forecast_mae(spark, sf0001).collect()
    base = {r.site_id: r for r in fc.baseline_mae(spark, sf0001).where("site_id is not null").collect()}
    assert {r.site_id for r in rows} == set(base) and all(0 <= r.hour <= 23 for r in rows)
    for site, expected in base.items():
        own = [r for r in rows if r.site_id == site]
        assert sum(r.points for r in own) == expected.points
        assert abs(sum(r.points * r.baseline_mae for r in own) / expected.points - expected.mae) < 1e-6
    assert all(r.beats_baseline == (r.mae < r.baseline_mae) for r in rows)


def test_hours_without_usable_values_stay_empty(spark):
    from datetime import datetime

    from photonflow.operators.series import hourly_means

    # Made-up readings: a mark for "missing", a negative value, and a gap of two hours.
    rows = [(1, datetime(2025, 1, 1, 5, 0), -9999.0), (1, datetime(2025, 1, 1, 5, 59, 59), -2.0),
            (1, datetime(2025, 1, 1, 8, 0), float("nan")), (2, datetime(2025, 1, 1, 0, 30), float("inf"))]
    got = hourly_means(spark.createDataFrame(rows, "site_id long, cmi_ts timestamp, ghi double"), ["ghi"])
    assert sorted((r.site_id, r.hour_start.hour, r.readings, r.ghi) for r in got.collect()) == [
        (1, 5, 2, -2.0), (1, 6, 0, None), (1, 7, 0, None), (1, 8, 1, None), (2, 0, 1, None)]
    assert hourly_means(spark.createDataFrame([], "site_id long, cmi_ts timestamp, ghi double"), ["ghi"]).count() == 0
