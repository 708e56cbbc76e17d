"""Forecasting jobs over ``irradiance_readings``: clean per-site series, supervised
windows, repeatable splits and model-ready tensors.

Each public function takes ``(spark, data_dir)``, reads the tables it needs
from ``data_dir`` and returns a DataFrame.  The ``*_SQL`` constants state the
same results in plain SQL over the raw tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from photonflow.operators import sampling, series, tensors
from photonflow.session import materialize, scratch_path
from photonflow.sources import readings as readings_source
from photonflow.sources.tables import table

SITE = 4000017  # the high-frequency station used as one long unkeyed series
LOOKBACK = 3
HORIZON = 2
FRACTION = 0.8
SEED = 200
WINDOW_X = ["ghi_lag_3", "ghi_lag_2", "ghi_lag_1"]
WINDOW_Y = ["ghi_lead_0", "ghi_lead_1"]


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    valid, _ = readings_source.split_valid(
        table(spark, data_dir, "irradiance_readings").select(
            *[F.col(f.name).cast(f.dataType) for f in readings_source.READINGS.fields]
        )
    )
    return valid


def clean_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.dedupe_readings(_raw(spark, data_dir))


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings under the declared schema; rows missing a key field are written to a quarantine."""
    return readings_source.read_readings(
        spark, f"{data_dir.rstrip('/')}/irradiance_readings.parquet", scratch_path(spark, "readings_quarantine")
    )


def dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean series table by upserting the readings in two loads (first and second half of
    the year by arrival), and read it back; equal to deduplicating all rows at once."""
    from photonflow.sources.series_table import merge_readings, read_series_table

    path = scratch_path(spark, "series_table")
    raw = _raw(spark, data_dir)
    early = F.dayofyear("received_at") <= 182
    merge_readings(spark, raw.filter(early), path)
    merge_readings(spark, raw.filter(~early), path)
    return read_series_table(spark, path)


def validate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.validate_readings(_raw(spark, data_dir))


def readings_gap_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gaps between successive readings of each site. Windows count rows and ignore time, so long
    gaps tell where their steps are not what they seem."""
    return series.gap_profile(clean_series(spark, data_dir))


def hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every site's readings on one hourly grid, so that equal numbers of steps span equal times at all sites."""
    return series.hourly_means(clean_series(spark, data_dir), ["cmi", "ghi"])


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.duplicate_keys(_raw(spark, data_dir))


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.lag_features(clean_series(spark, data_dir), ("cmi", "ghi"), LOOKBACK)


def lead_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.lead_targets(clean_series(spark, data_dir), ("cmi", "ghi"), HORIZON)


def align_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.align_shifts(clean_series(spark, data_dir), ("cmi", "ghi"), LOOKBACK, HORIZON)


def select_window_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.select_window_columns(align_shifts(spark, data_dir), ("ghi",), ("ghi",), LOOKBACK, HORIZON)


def trim_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.trim_edges(select_window_columns(spark, data_dir), LOOKBACK, HORIZON - 1)


def supervised_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.supervised_windows(clean_series(spark, data_dir), ("ghi",), ("ghi",), LOOKBACK, HORIZON)


def single_series_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    one = clean_series(spark, data_dir).filter(F.col("site_id") == SITE).drop("site_id")
    return series.supervised_windows(one, ("ghi",), ("ghi",), LOOKBACK, HORIZON, keys=())


def cross_variable_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    shifts = [(series.shift_name("cmi", -i), "cmi", -i) for i in range(LOOKBACK, 0, -1)]
    shifts += [("cmi_lead_0", "cmi", 0), ("ghi_lead_0", "ghi", 0), ("ghi_lead_1", "ghi", 1)]
    out = series.row_offsets(
        clean_series(spark, data_dir), shifts, ["site_id"], "cmi_ts", need_before=LOOKBACK, need_after=HORIZON - 1
    )
    return out.filter("_has_before AND _has_after").select("site_id", "cmi_ts", *[s[0] for s in shifts])


def long_horizon_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    lookback, horizon = 12, 4
    w = series.supervised_windows(clean_series(spark, data_dir), ("ghi",), ("ghi",), lookback, horizon)
    return tensors.pack_inputs_targets(
        w,
        [series.shift_name("ghi", -i) for i in range(lookback, 0, -1)],
        [series.shift_name("ghi", i) for i in range(horizon)],
    )


def windows_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supervised windows with the exact 80/20 ``split`` column."""
    return sampling.sample_exact(supervised_windows(spark, data_dir), ["site_id", "cmi_ts"], FRACTION, SEED)


def sample_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows_split(spark, data_dir).select("site_id", "cmi_ts", "split")


def holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    w = supervised_windows(spark, data_dir)
    train = sampling.sample_exact(w, ["site_id", "cmi_ts"], FRACTION, SEED).filter(F.col("split") == "train")
    return sampling.holdout(w, train)


def pack_inputs_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return tensors.pack_inputs_targets(supervised_windows(spark, data_dir), WINDOW_X, WINDOW_Y)


def to_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return tensors.to_sequences(pack_inputs_targets(spark, data_dir))


def split_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    split = windows_split(spark, data_dir)
    seqs = tensors.to_sequences(tensors.pack_inputs_targets(split, WINDOW_X, WINDOW_Y, ["site_id", "cmi_ts", "split"]))
    return tensors.split_shapes(seqs)


def model_windows(spark: SparkSession, data_dir: str, by=()) -> DataFrame:
    """Clean windows (no null or NaN), split exactly 80/20, packed as sequences."""
    w = supervised_windows(spark, data_dir)
    w = w.filter(~tensors.has_missing(WINDOW_X + WINDOW_Y))
    w = sampling.sample_exact(w, ["site_id", "cmi_ts"], FRACTION, SEED, by=by)
    packed = tensors.pack_inputs_targets(w, WINDOW_X, WINDOW_Y, ["site_id", "cmi_ts", "split"])
    return tensors.to_sequences(packed).select("site_id", "cmi_ts", "split", "x", "y")


def write_forecast_dataset(ds: DataFrame, root: str) -> tuple[str, str]:
    """Write the training and test tensors in one pass, as the datasets ``<root>/split=train`` and
    ``<root>/split=test``; returns their paths."""
    ds.write.mode("overwrite").partitionBy("split").parquet(root)
    return f"{root}/split=train", f"{root}/split=test"


def read_forecast_dataset(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(root).select("site_id", "cmi_ts", "split", "x", "y")


def forecast_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "forecast_dataset")
    write_forecast_dataset(model_windows(spark, data_dir), root)
    return read_forecast_dataset(spark, root)


def last_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    test = model_windows(spark, data_dir).filter(F.col("split") == "test")
    last = F.element_at(F.element_at("x", -1), 1)
    steps = test.select("site_id", "cmi_ts", last.alias("forecast"), F.posexplode("y").alias("step", "actual"))
    return steps.select(
        "site_id", "cmi_ts", F.col("step").cast("int"), "actual", "forecast",
        F.abs(F.col("forecast") - F.col("actual")).alias("abs_error"),
    )


def baseline_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    errs = last_value_forecast(spark, data_dir)
    return errs.rollup("site_id").agg(
        F.count(F.lit(1)).cast("long").alias("points"), F.avg("abs_error").alias("mae")
    )


# ---------------------------------------------------------------------------
# The same results in plain SQL over the raw table.

SERIES_SQL = """
SELECT site_id, cmi_ts, cmi, ghi, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY site_id, cmi_ts
      ORDER BY received_at DESC, ghi DESC NULLS LAST, cmi DESC NULLS LAST) AS rn
  FROM irradiance_readings
  WHERE site_id IS NOT NULL AND cmi_ts IS NOT NULL AND received_at IS NOT NULL) d
WHERE rn = 1
"""

READ_READINGS_SQL = """
SELECT site_id, cmi_ts, cmi, ghi, received_at FROM irradiance_readings
WHERE site_id IS NOT NULL AND cmi_ts IS NOT NULL AND received_at IS NOT NULL
"""

DEDUPE_READINGS_SQL = SERIES_SQL

READINGS_GAP_PROFILE_SQL = f"""
WITH series AS ({SERIES_SQL}),
steps AS (SELECT site_id, epoch_us(lead(cmi_ts) OVER (PARTITION BY site_id ORDER BY cmi_ts)) - epoch_us(cmi_ts) AS gap FROM series),
ranked AS (
  SELECT site_id, gap, row_number() OVER (PARTITION BY site_id ORDER BY gap NULLS LAST) AS place,
         count(*) OVER (PARTITION BY site_id) AS readings, count(gap) OVER (PARTITION BY site_id) AS gaps
  FROM steps),
middle AS (SELECT site_id, min(gap) FILTER (100 * place >= 50 * gaps) AS p50 FROM ranked GROUP BY site_id)
SELECT r.site_id, any_value(readings) AS readings, any_value(gaps) AS gaps, min(gap) / 1e6 AS min_s,
       any_value(p50) / 1e6 AS p50_s, min(gap) FILTER (100 * place >= 90 * gaps) / 1e6 AS p90_s,
       min(gap) FILTER (100 * place >= 99 * gaps) / 1e6 AS p99_s, max(gap) / 1e6 AS max_s,
       count(*) FILTER (gap > p50) AS longer_gaps
FROM ranked r JOIN middle m ON r.site_id = m.site_id GROUP BY r.site_id
"""

DUPLICATE_KEYS_SQL = """
SELECT site_id, cmi_ts, sum(c) AS n, count(*) AS versions FROM (
  SELECT site_id, cmi_ts, cmi, ghi, received_at, count(*) AS c FROM irradiance_readings
  WHERE site_id IS NOT NULL AND cmi_ts IS NOT NULL AND received_at IS NOT NULL
  GROUP BY ALL) v
GROUP BY site_id, cmi_ts HAVING sum(c) > 1
"""

VALIDATE_READINGS_SQL = """
WITH raw AS (SELECT * FROM irradiance_readings
             WHERE site_id IS NOT NULL AND cmi_ts IS NOT NULL AND received_at IS NOT NULL),
whole AS (SELECT site_id, cmi_ts, cmi, ghi, received_at, count(*) AS c FROM raw GROUP BY ALL),
keys AS (SELECT site_id, cmi_ts, count(*) AS versions FROM whole GROUP BY ALL),
per_site_keys AS (SELECT site_id, count(*) AS keys, sum(versions) AS distinct_rows,
                         count(*) FILTER (WHERE versions > 1) AS conflicting_keys FROM keys GROUP BY site_id)
SELECT r.site_id, count(*) AS rows, count(*) - any_value(k.distinct_rows) AS extra_copies,
       any_value(k.keys) AS keys, any_value(k.conflicting_keys) AS conflicting_keys,
       count(*) FILTER (WHERE cmi IS NULL) AS null_cmi, count(*) FILTER (WHERE ghi IS NULL) AS null_ghi,
       count(*) FILTER (WHERE isnan(ghi)) AS nan_ghi, count(*) FILTER (WHERE ghi = -9999.0) AS sentinel_ghi,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(cmi_ts) > 3600000000) AS late_rows,
       min(cmi_ts) AS first_ts, max(cmi_ts) AS last_ts
FROM raw r JOIN per_site_keys k ON r.site_id = k.site_id
GROUP BY r.site_id
"""

_SHIFTED_SQL = """
WITH series AS ({series}),
shifted AS (
  SELECT site_id, cmi_ts,
         lag(cmi, 3) OVER w AS cmi_lag_3, lag(cmi, 2) OVER w AS cmi_lag_2, lag(cmi, 1) OVER w AS cmi_lag_1,
         cmi AS cmi_lead_0, lead(cmi, 1) OVER w AS cmi_lead_1,
         lag(ghi, 3) OVER w AS ghi_lag_3, lag(ghi, 2) OVER w AS ghi_lag_2, lag(ghi, 1) OVER w AS ghi_lag_1,
         ghi AS ghi_lead_0, lead(ghi, 1) OVER w AS ghi_lead_1,
         row_number() OVER w AS pos, count(*) OVER (PARTITION BY site_id) AS n
  FROM series WINDOW w AS (PARTITION BY site_id ORDER BY cmi_ts))
""".format(series=SERIES_SQL)

LAG_FEATURES_SQL = _SHIFTED_SQL + """
SELECT site_id, cmi_ts, cmi_lag_3, cmi_lag_2, cmi_lag_1, ghi_lag_3, ghi_lag_2, ghi_lag_1 FROM shifted
"""

LEAD_TARGETS_SQL = _SHIFTED_SQL + """
SELECT site_id, cmi_ts, cmi_lead_0, cmi_lead_1, ghi_lead_0, ghi_lead_1 FROM shifted
"""

ALIGN_SHIFTS_SQL = _SHIFTED_SQL + """
SELECT site_id, cmi_ts, cmi_lag_3, cmi_lag_2, cmi_lag_1, cmi_lead_0, cmi_lead_1,
       ghi_lag_3, ghi_lag_2, ghi_lag_1, ghi_lead_0, ghi_lead_1 FROM shifted
"""

SELECT_WINDOW_COLUMNS_SQL = _SHIFTED_SQL + """
SELECT site_id, cmi_ts, ghi_lag_3, ghi_lag_2, ghi_lag_1, ghi_lead_0, ghi_lead_1 FROM shifted
"""

_WINDOWS_SQL = _SHIFTED_SQL + """,
windows AS (SELECT site_id, cmi_ts, ghi_lag_3, ghi_lag_2, ghi_lag_1, ghi_lead_0, ghi_lead_1
            FROM shifted WHERE pos > 3 AND pos <= n - 1)
"""

SUPERVISED_WINDOWS_SQL = _WINDOWS_SQL + "SELECT * FROM windows"

TRIM_EDGES_SQL = SUPERVISED_WINDOWS_SQL

CROSS_VARIABLE_WINDOWS_SQL = _SHIFTED_SQL + """
SELECT site_id, cmi_ts, cmi_lag_3, cmi_lag_2, cmi_lag_1, cmi_lead_0, ghi_lead_0, ghi_lead_1
FROM shifted WHERE pos > 3 AND pos <= n - 1
"""

SINGLE_SERIES_WINDOWS_SQL = """
WITH series AS ({series}),
one AS (
  SELECT cmi_ts, lag(ghi, 3) OVER w AS ghi_lag_3, lag(ghi, 2) OVER w AS ghi_lag_2, lag(ghi, 1) OVER w AS ghi_lag_1,
         ghi AS ghi_lead_0, lead(ghi, 1) OVER w AS ghi_lead_1,
         row_number() OVER w AS pos, count(*) OVER () AS n
  FROM series WHERE site_id = 4000017 WINDOW w AS (ORDER BY cmi_ts))
SELECT cmi_ts, ghi_lag_3, ghi_lag_2, ghi_lag_1, ghi_lead_0, ghi_lead_1 FROM one WHERE pos > 3 AND pos <= n - 1
""".format(series=SERIES_SQL)

LONG_HORIZON_WINDOWS_SQL = """
WITH series AS ({series}),
s AS (
  SELECT site_id, cmi_ts,
         [lag(ghi, 12) OVER w, lag(ghi, 11) OVER w, lag(ghi, 10) OVER w, lag(ghi, 9) OVER w,
          lag(ghi, 8) OVER w, lag(ghi, 7) OVER w, lag(ghi, 6) OVER w, lag(ghi, 5) OVER w,
          lag(ghi, 4) OVER w, lag(ghi, 3) OVER w, lag(ghi, 2) OVER w, lag(ghi, 1) OVER w] AS x,
         [ghi, lead(ghi, 1) OVER w, lead(ghi, 2) OVER w, lead(ghi, 3) OVER w] AS y,
         row_number() OVER w AS pos, count(*) OVER (PARTITION BY site_id) AS n
  FROM series WINDOW w AS (PARTITION BY site_id ORDER BY cmi_ts))
SELECT site_id, cmi_ts, x, y FROM s WHERE pos > 12 AND pos <= n - 3
""".format(series=SERIES_SQL)

_SPLIT_TAIL = """
hashed AS (
  SELECT *, ('0x' || substr(md5('200:' || CAST(site_id AS VARCHAR) || ':' || CAST(epoch_us(cmi_ts) AS VARCHAR)),
                            1, 8))::BIGINT AS h
  FROM {source}),
ranked AS (SELECT *, row_number() OVER (ORDER BY h, site_id, cmi_ts) AS r, count(*) OVER () AS total FROM hashed),
split AS (SELECT *, CASE WHEN r <= round_even(0.8 * total, 0) THEN 'train' ELSE 'test' END AS split FROM ranked)
"""

_SPLIT_SQL = _WINDOWS_SQL + "," + _SPLIT_TAIL

SAMPLE_EXACT_SQL = _SPLIT_SQL.format(source="windows") + "SELECT site_id, cmi_ts, split FROM split"

HOLDOUT_SQL = _SPLIT_SQL.format(source="windows") + """
SELECT site_id, cmi_ts, ghi_lag_3, ghi_lag_2, ghi_lag_1, ghi_lead_0, ghi_lead_1 FROM split WHERE split = 'test'
"""

PACK_INPUTS_TARGETS_SQL = _WINDOWS_SQL + """
SELECT site_id, cmi_ts, [ghi_lag_3, ghi_lag_2, ghi_lag_1] AS x, [ghi_lead_0, ghi_lead_1] AS y FROM windows
"""

TO_SEQUENCES_SQL = _WINDOWS_SQL + """
SELECT site_id, cmi_ts, [[ghi_lag_3], [ghi_lag_2], [ghi_lag_1]] AS x, [ghi_lead_0, ghi_lead_1] AS y FROM windows
"""

SPLIT_SHAPES_SQL = _SPLIT_SQL.format(source="windows") + """
SELECT split, count(*) AS rows, 3 AS timesteps, 1 AS features, 2 AS horizon FROM split GROUP BY split
"""

_CLEAN_SPLIT_SQL = _WINDOWS_SQL + """,
clean AS (SELECT * FROM windows
          WHERE NOT (ghi_lag_3 IS NULL OR isnan(ghi_lag_3) OR ghi_lag_2 IS NULL OR isnan(ghi_lag_2)
                     OR ghi_lag_1 IS NULL OR isnan(ghi_lag_1) OR ghi_lead_0 IS NULL OR isnan(ghi_lead_0)
                     OR ghi_lead_1 IS NULL OR isnan(ghi_lead_1))),""" + _SPLIT_TAIL.format(source="clean")

FORECAST_DATASET_SQL = _CLEAN_SPLIT_SQL + """
SELECT site_id, cmi_ts, split, [[ghi_lag_3], [ghi_lag_2], [ghi_lag_1]] AS x, [ghi_lead_0, ghi_lead_1] AS y
FROM split
"""

_LAST_VALUE_SQL = _CLEAN_SPLIT_SQL + """,
steps AS (
  SELECT site_id, cmi_ts, 0 AS step, ghi_lead_0 AS actual, ghi_lag_1 AS forecast FROM split WHERE split = 'test'
  UNION ALL
  SELECT site_id, cmi_ts, 1 AS step, ghi_lead_1 AS actual, ghi_lag_1 AS forecast FROM split WHERE split = 'test')
"""

HOURLY_SERIES_SQL = """
WITH series AS ({series}),
hours AS (
  SELECT site_id, time_bucket(INTERVAL 1 HOUR, cmi_ts) AS hour_start, count(*) AS readings,
         avg(cmi) FILTER (WHERE isfinite(cmi) AND cmi <> -9999.0) AS cmi,
         avg(ghi) FILTER (WHERE isfinite(ghi) AND ghi <> -9999.0) AS ghi
  FROM series GROUP BY ALL),
grid AS (
  SELECT site_id, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
  FROM hours GROUP BY site_id)
SELECT g.site_id, g.hour_start, coalesce(h.readings, 0) AS readings, h.cmi, h.ghi
FROM grid g LEFT JOIN hours h ON g.site_id IS NOT DISTINCT FROM h.site_id AND g.hour_start = h.hour_start
""".format(series=SERIES_SQL)

LAST_VALUE_FORECAST_SQL = _LAST_VALUE_SQL + """
SELECT site_id, cmi_ts, step, actual, forecast, abs(forecast - actual) AS abs_error FROM steps
"""

BASELINE_MAE_SQL = _LAST_VALUE_SQL + """
SELECT site_id, count(*) AS points, avg(abs(forecast - actual)) AS mae FROM steps GROUP BY ROLLUP (site_id)
"""


# ---------------------------------------------------------------------------
# Forecasters.  Training runs once per input table and settings: the model and
# its history are saved under the shared checkpoint folder, keyed by a
# fingerprint of the readings table, and later jobs load them.

UNITS = 50
EPOCHS = 500
BATCH_SIZE = 2
MIN_SITE_WINDOWS = 10


def trained_forecaster(spark: SparkSession, data_dir: str, epochs: int | None = None):
    """Train the forecaster of all sites on this table.

    Returns ``(model, history, model_path, dataset)``; every call trains anew and saves its model in a
    folder of its own.
    """
    from photonflow.operators import forecast as fo

    ds = materialize(model_windows(spark, data_dir), "windows")
    root = scratch_path(spark, "forecasters")
    train, test = ds.filter(F.col("split") == "train"), ds.filter(F.col("split") == "test")
    model, hist = fo.fit_forecaster(train, test, units=UNITS, epochs=epochs or EPOCHS, batch_size=BATCH_SIZE, seed=SEED)
    model.save(spark, f"{root}/model")
    hist.write.parquet(f"{root}/history")
    return model, spark.read.parquet(f"{root}/history"), f"{root}/model", ds


def _site_holdout(spark: SparkSession, data_dir: str, epochs: int | None = None) -> DataFrame:
    """Forecasts of the windows that each site's own model has not seen.

    Only sites with at least ``MIN_SITE_WINDOWS`` windows get a model; all models are saved in one table.
    """
    from photonflow.operators import forecast as fo

    ds = materialize(model_windows(spark, data_dir, by=["site_id"]), "site-windows")
    sizes = ds.groupBy("site_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= MIN_SITE_WINDOWS)
    modelled = ds.join(sizes.select("site_id"), "site_id", "left_semi")
    train, test = modelled.filter(F.col("split") == "train"), modelled.filter(F.col("split") == "test")
    models = fo.fit_forecasters(train, test, ["site_id"], scratch_path(spark, "site-forecasters"), units=UNITS,
                                epochs=epochs or EPOCHS, batch_size=BATCH_SIZE, seed=SEED)
    return fo.forecast_each(models, test, ["site_id"])


def fit_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the global forecaster and list its weight tensors."""
    from photonflow.ml.lstm import views

    model, _, path, _ = trained_forecaster(spark, data_dir)
    theta = model.weights["[]"]
    rows = [(name, list(v.shape), v.ravel().tolist()) for name, v in views(theta, model.shape).items()]
    return spark.createDataFrame(rows, "tensor string, shape array<int>, weights array<double>")


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    _, hist, _, _ = trained_forecaster(spark, data_dir)
    return hist.select(F.col("epoch").cast("int"), "loss", "val_loss")


def forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    from photonflow.operators import forecast as fo

    model, _, _, ds = trained_forecaster(spark, data_dir)
    return fo.forecast(model, ds.filter(F.col("split") == "test")).select("site_id", "cmi_ts", "yhat")


def _holdout_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    from photonflow.operators import forecast as fo

    model, _, _, ds = trained_forecaster(spark, data_dir)
    return fo.forecast(model, ds.filter(F.col("split") == "test"))


def forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    from photonflow.operators import forecast as fo

    return fo.forecast_vs_actual(_holdout_pairs(spark, data_dir))


def forecast_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    from photonflow.operators import forecast as fo

    return fo.forecast_mae(fo.forecast_vs_actual(_holdout_pairs(spark, data_dir)))


def run_forecast_job(spark: SparkSession, data_dir: str, out_root: str) -> DataFrame:
    """The whole forecasting job, writing under ``out_root``: ``duplicate_keys``, ``series`` (the
    upsertable clean series table), ``train`` and ``holdout`` windows, ``model``, ``history``; prints
    the holdout MAE and returns the holdout forecasts."""
    from photonflow.operators import forecast as fo
    from photonflow.sources.series_table import merge_readings

    raw = readings_source.read_readings(
        spark, f"{data_dir.rstrip('/')}/irradiance_readings.parquet", f"{out_root}/quarantine"
    )
    series.duplicate_keys(raw).write.mode("overwrite").parquet(f"{out_root}/duplicate_keys")
    merge_readings(spark, raw, f"{out_root}/series")
    model, hist, _, ds = trained_forecaster(spark, data_dir)
    _, holdout_path = write_forecast_dataset(ds, f"{out_root}/windows")
    model.save(spark, f"{out_root}/model")
    hist.write.mode("overwrite").parquet(f"{out_root}/history")
    pred = fo.forecast(model, spark.read.parquet(holdout_path))
    pred.select("site_id", "cmi_ts", "y", "yhat").write.mode("overwrite").parquet(f"{out_root}/forecasts")
    out = spark.read.parquet(f"{out_root}/forecasts")
    mae = fo.forecast_mae(fo.forecast_vs_actual(out)).first()
    print(f"holdout MAE over {mae.points} points: {mae.mae}")
    return out


def forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_forecast_job(spark, data_dir, scratch_path(spark, "forecast_job"))


def per_site_forecasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """One model per site with at least 10 windows, each trained on its own site's windows
    (split 80/20 within the site); forecasts of each modelled site's holdout."""
    return _site_holdout(spark, data_dir).select("site_id", "cmi_ts", "y", "yhat")


def per_site_forecast_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = _site_holdout(spark, data_dir)
    last = F.element_at(F.element_at("x", -1), 1)
    pts = pairs.select(
        "site_id", F.posexplode(F.arrays_zip(F.col("y").alias("a"), F.col("yhat").alias("f"))), last.alias("last")
    )
    return pts.groupBy("site_id").agg(
        F.count(F.lit(1)).cast("long").alias("points"),
        F.avg(F.abs(F.col("col.f") - F.col("col.a"))).alias("mae"),
        F.avg(F.abs(F.col("last") - F.col("col.a"))).alias("baseline_mae"),
    )


def residual_forecast_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the forecaster beats repeating the last value: both holdout errors by site and hour of day."""
    from photonflow.operators import forecast as fo

    return fo.errors_by_hour(_holdout_pairs(spark, data_dir))


def next_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the forecaster and forecast the next two readings of every site from its newest three."""
    from photonflow.operators import forecast as fo

    model, _, _, _ = trained_forecaster(spark, data_dir)
    return fo.next_values(model, series.last_rows(clean_series(spark, data_dir), LOOKBACK, "ghi"))
