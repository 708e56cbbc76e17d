"""Row-offset windows, dedupe, exact sampling and the upsertable series table on small built inputs."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from photonflow.operators import sampling, series

T0 = dt.datetime(2024, 1, 1)


def hourly(spark, ghi, site=1, start=0):
    rows = [(site, T0 + dt.timedelta(hours=start + i), float(i + 1), None if g is None else float(g)) for i, g in enumerate(ghi)]
    return spark.createDataFrame(rows, "site_id long, cmi_ts timestamp, cmi double, ghi double")


def windows(df, lookback=3, horizon=2, target_rows=series.DEFAULT_TARGET_ROWS, keys=("site_id",)):
    return series.supervised_windows(df, ("ghi",), ("ghi",), lookback, horizon, keys, "cmi_ts", target_rows)


def test_base_case(spark):
    got = windows(hourly(spark, [10.0, 20, 30, 40, 50, 60, 70])).orderBy("cmi_ts").collect()
    assert [(r.cmi_ts.hour, r.ghi_lag_3, r.ghi_lag_2, r.ghi_lag_1, r.ghi_lead_0, r.ghi_lead_1) for r in got] == [
        (3, 10, 20, 30, 40, 50), (4, 20, 30, 40, 50, 60), (5, 30, 40, 50, 60, 70)]


def test_short_series_and_long_horizon(spark):
    assert windows(hourly(spark, [1.0, 2, 3, 4])).count() == 0
    assert windows(hourly(spark, [1.0, 2, 3, 4, 5])).count() == 1
    assert windows(hourly(spark, [float(i) for i in range(20)]), 12, 4).count() == 5


def test_null_and_nan_survive(spark):
    got = windows(hourly(spark, [10.0, 20, 30, None, 50, float("nan"), 70])).orderBy("cmi_ts").collect()
    assert len(got) == 3
    assert got[0].ghi_lead_0 is None and math.isnan(got[1].ghi_lead_1)


def test_row_order_and_gaps_do_not_matter(spark):
    base = hourly(spark, [10.0, 20, 30, 40, 50, 60, 70])
    shuffled = base.orderBy(F.rand(3)).repartition(5)
    gappy = base.withColumn("cmi_ts", F.col("cmi_ts") + F.expr("make_interval(0, 0, 0, 0, cast(cmi as int) * 5)"))
    a = sorted(tuple(r)[2:] for r in windows(base).collect())
    assert a == sorted(tuple(r)[2:] for r in windows(shuffled).collect())
    assert a == sorted(tuple(r)[2:] for r in windows(gappy).collect())


def _naive(rows, lb, hz):
    out = []
    by = {}
    for site, ts, v in rows:
        by.setdefault(site, []).append((ts, v))
    for site, lst in by.items():
        lst.sort()
        vals = [v for _, v in lst]
        for i in range(lb, len(lst) - hz + 1):
            out.append((site, lst[i][0], *vals[i - lb:i], *vals[i:i + hz]))
    return sorted(out, key=repr)


def _nan_text(row):
    return tuple("nan" if isinstance(x, float) and math.isnan(x) else x for x in row)


@pytest.mark.parametrize("target_rows", [1, 3, 7, 50])
def test_bucketed_windows_equal_plain_slicing(spark, target_rows):
    rnd = random.Random(target_rows)
    rows = []
    for site in range(4):
        n = rnd.choice([0, 2, 5, 40, 300]) if site else 700  # one site holds most rows
        t = 0
        for _ in range(n):
            t += rnd.choice([1, 1, 2, 600, 36000])
            v = rnd.choice([None, float("nan"), rnd.random()]) if rnd.random() < 0.1 else rnd.random()
            rows.append((site, T0 + dt.timedelta(seconds=t), v))
    df = spark.createDataFrame(rows, "site_id long, cmi_ts timestamp, ghi double")
    for lb, hz in [(3, 2), (12, 4), (1, 1)]:
        got = windows(df, lb, hz, target_rows).collect()
        want = _naive(rows, lb, hz)
        assert sorted((_nan_text(tuple(r)) for r in got), key=repr) == sorted((_nan_text(w) for w in want), key=repr)


def test_unkeyed_series_with_small_buckets(spark):
    rows = [(1, T0 + dt.timedelta(seconds=i * i), float(i)) for i in range(200)]
    df = spark.createDataFrame(rows, "site_id long, cmi_ts timestamp, ghi double").drop("site_id")
    got = series.supervised_windows(df, ("ghi",), ("ghi",), 3, 2, (), "cmi_ts", 5).collect()
    assert len(got) == 196
    assert all(r.ghi_lag_3 == r.ghi_lead_0 - 3 and r.ghi_lead_1 == r.ghi_lead_0 + 1 for r in got)


def test_dedupe_tie_rules(spark):
    late = T0 + dt.timedelta(days=1)
    rows = [
        (1, T0, 0.1, 5.0, T0), (1, T0, 0.2, 1.0, late),                       # later receipt wins
        (2, T0, 0.1, None, late), (2, T0, 0.3, 2.0, late),                    # null ghi below numbers
        (3, T0, 0.1, float("nan"), late), (3, T0, 0.3, 9.0, late),            # NaN above numbers
        (4, T0, None, 1.0, late), (4, T0, 0.5, 1.0, late), (4, T0, 0.5, 1.0, late),  # then greatest cmi
    ]
    df = spark.createDataFrame(rows, "site_id long, cmi_ts timestamp, cmi double, ghi double, received_at timestamp")
    got = {r.site_id: r for r in series.dedupe_readings(df).collect()}
    assert (got[1].cmi, got[1].ghi) == (0.2, 1.0)
    assert (got[2].cmi, got[2].ghi) == (0.3, 2.0)
    assert got[3].cmi == 0.1 and math.isnan(got[3].ghi)
    assert got[4].cmi == 0.5
    dups = {r.site_id: (r.n, r.versions) for r in series.duplicate_keys(df).collect()}
    assert dups == {1: (2, 2), 2: (2, 2), 3: (2, 2), 4: (3, 2)}
    with pytest.raises(ValueError):
        series.assert_unique_keys(df)
    series.assert_unique_keys(series.dedupe_readings(df))


@pytest.mark.parametrize("n", [0, 1, 2, 5, 13, 1000])
def test_sample_exact_counts_and_independence(spark, n):
    rows = [(i % 7, T0 + dt.timedelta(minutes=i)) for i in range(n)]
    df = spark.createDataFrame(rows, "site_id long, cmi_ts timestamp")
    a = {(r.site_id, r.cmi_ts): r.split for r in sampling.sample_exact(df, ["site_id", "cmi_ts"]).collect()}
    b = {(r.site_id, r.cmi_ts): r.split
         for r in sampling.sample_exact(df.repartition(7).orderBy(F.rand(1)), ["site_id", "cmi_ts"]).collect()}
    assert a == b and len(a) == n
    assert sum(v == "train" for v in a.values()) == round(0.8 * n)
    if n >= 13:
        c = {(r.site_id, r.cmi_ts): r.split for r in sampling.sample_exact(df, ["site_id", "cmi_ts"], seed=7).collect()}
        assert c != a
        per = sampling.sample_exact(df, ["site_id", "cmi_ts"], by=["site_id"]).groupBy("site_id").agg(
            F.count(F.lit(1)).alias("n"), F.sum((F.col("split") == "train").cast("int")).alias("t")).collect()
        assert all(r.t == round(0.8 * r.n) for r in per)


def test_stored_path_matches_recomputed(spark):
    rows = [(i % 3, T0 + dt.timedelta(minutes=7 * i), float(i % 11)) for i in range(400)]
    df = spark.createDataFrame(rows, "site_id long, cmi_ts timestamp, ghi double")
    shifts = series.window_shifts(["ghi"], 3, 2)
    a = series.row_offsets(df, shifts, ["site_id"], "cmi_ts", 3, 1, target_rows=9, store_input=False,
                           store_buckets=False)
    b = series.row_offsets(df, shifts, ["site_id"], "cmi_ts", 3, 1, target_rows=9, store_input=True,
                           store_buckets=True)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_quarantine_splits_rows_missing_keys(spark, tmp_dir):
    from photonflow.sources import readings

    rows = [(1, T0, 0.1, 1.0, T0), (None, T0, 0.2, 2.0, T0), (2, None, 0.3, None, T0), (3, T0, None, float("nan"), None),
            (1, T0, 0.1, 1.0, T0)]
    schema = "site_id long, cmi_ts timestamp, cmi double, ghi double, received_at timestamp"
    path = f"{tmp_dir}/raw"
    spark.createDataFrame(rows, schema).write.parquet(path)
    valid = readings.read_readings(spark, path, f"file://{tmp_dir}/quarantine")
    bad = spark.read.parquet(f"file://{tmp_dir}/quarantine")
    assert valid.count() == 2 and bad.count() == 3
    assert valid.columns == bad.columns == ["site_id", "cmi_ts", "cmi", "ghi", "received_at"]


def test_busy_site_is_spread_whatever_the_broadcast_limit(spark):
    rows = [(1, T0 + dt.timedelta(seconds=20 * i), float(i)) for i in range(20_000)] + [(2, T0, 1.0)]
    rows.append((1, T0 + dt.timedelta(days=20_000), 0.0))  # a stray date
    df = spark.createDataFrame(rows, "site_id long, cmi_ts timestamp, ghi double")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    coalesce = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = series.row_offsets(df, series.window_shifts(["ghi"], 3, 2), ["site_id"], "cmi_ts", 3, 1, target_rows=500)
        tasks = [r["count"] for r in out.filter("site_id = 1").groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    assert sum(tasks) == 20_001 and len(tasks) >= 6 and max(tasks) < 8_000
