"""Series operators: deduplication, profiling and row-offset windows.

A series is a DataFrame with optional key columns, one ordering column that is
unique within a key, and value columns.  Offsets count rows, not time.

Row offsets are computed without putting a whole series into one task: each
series is cut into time buckets sized from its row count (about
``target_rows`` rows each).  Lags and leads are taken inside a bucket by one
windowed pass partitioned by ``(keys, bucket)``; only the few rows near a
bucket edge, whose neighbours lie in another bucket, are fixed up by a second
window over those edge rows alone.  A key holding a third of all rows is
therefore spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from photonflow.session import materialize

DEFAULT_TARGET_ROWS = 200_000

def _order_number(col: str, df: DataFrame) -> Column:
    dtype = dict(df.dtypes)[col]
    if dtype.startswith("timestamp"):
        return F.unix_micros(F.col(col).cast("timestamp"))
    if dtype == "date":
        return F.unix_date(F.col(col)).cast("long")
    if dtype in ("float", "double") or dtype.startswith("decimal"):
        return F.col(col).cast("double")
    return F.col(col).cast("long")


def shift_name(var: str, offset: int) -> str:
    """Column name for ``var`` shifted by ``offset`` rows: ``ghi_lag_3``, ``ghi_lead_0``."""
    return f"{var}_lag_{-offset}" if offset < 0 else f"{var}_lead_{offset}"


def row_offsets(
    df: DataFrame,
    shifts: Sequence[tuple[str, str, int]],
    keys: Sequence[str] = (),
    order_by: str = "cmi_ts",
    need_before: int = 0,
    need_after: int = 0,
    target_rows: int = DEFAULT_TARGET_ROWS,
    store_input: bool = True,
    store_buckets: bool = False,
) -> DataFrame:
    """Add shifted copies of columns, counted in rows within each key.

    ``shifts`` holds ``(out_name, source_col, offset)``; a negative offset looks
    back, a positive one ahead, 0 copies the row's own value.  Missing
    neighbours give null.  When ``need_before``/``need_after`` are set, boolean
    columns ``_has_before`` and ``_has_after`` tell whether the row has at least
    that many rows before/after it in its key.

    The input is read by the bucket statistics and by the first pass, and the first pass by
    the inner and the edge rows; Spark does not reuse the shuffles of these differently pruned
    branches.  With ``store_input`` the input is written once to the shared checkpoint folder
    and read back; ``store_buckets`` does the same for the first pass.
    """
    keys = list(keys)
    reach = max([abs(o) for _, _, o in shifts] + [need_before, need_after, 1])
    t = "__t"
    base = df.withColumn(t, _order_number(order_by, df))
    join_keys = keys or ["__one"]
    if not keys:
        base = base.withColumn("__one", F.lit(0))
    if store_input:
        base = materialize(base, "row-offsets-input")

    # One bucket width for all keys, from the densest stretch (a day, for times) of any key: no bucket
    # there holds much more than target_rows rows, and one stray value far away changes nothing.
    stretch = 86_400_000_000 if dict(df.dtypes)[order_by].startswith("timestamp") else 1_000
    dense = base.groupBy(*join_keys, F.floor(F.col(t) / stretch)).agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0]
    width = max(1, int(stretch * target_rows / (dense or 1)))
    bucketed = base.withColumn("__bucket", F.floor(F.col(t) / width).cast("long"))

    w1 = Window.partitionBy(*join_keys, "__bucket").orderBy(t)
    w1_all = Window.partitionBy(*join_keys, "__bucket")
    inner_cols = {}
    for name, src, off in shifts:
        if off < 0:
            inner_cols[name] = F.lag(src, -off).over(w1)
        elif off > 0:
            inner_cols[name] = F.lead(src, off).over(w1)
        else:
            inner_cols[name] = F.col(src)
    stage1 = bucketed.select(
        "*",
        *[c.alias(n) for n, c in inner_cols.items()],
        F.row_number().over(w1).alias("__rn"),
        F.count(F.lit(1)).over(w1_all).alias("__cnt"),
    )
    if store_buckets:
        stage1 = materialize(stage1, "row-offsets-buckets")
    edge = (F.col("__rn") <= reach) | (F.col("__rn") > F.col("__cnt") - reach)

    out_names = [n for n, _, _ in shifts]
    flag_cols = []
    if need_before:
        flag_cols.append("_has_before")
    if need_after:
        flag_cols.append("_has_after")
    keep = [c for c in df.columns] + out_names + flag_cols

    inner = stage1.filter(~edge)
    if need_before:
        inner = inner.withColumn("_has_before", F.lit(True))
    if need_after:
        inner = inner.withColumn("_has_after", F.lit(True))

    # Rows near a bucket edge: take cross-bucket neighbours from a window over edge rows only.
    w2 = Window.partitionBy(*join_keys).orderBy(t) if keys else Window.partitionBy("__one").orderBy(t)
    edges = stage1.filter(edge)
    fixed = []
    for name, src, off in shifts:
        if off < 0:
            inside = F.col("__rn") > -off
            across = F.lag(src, -off).over(w2)
        elif off > 0:
            inside = F.col("__rn") + off <= F.col("__cnt")
            across = F.lead(src, off).over(w2)
        else:
            fixed.append(F.col(name).alias(name))
            continue
        fixed.append(F.when(inside, F.col(name)).otherwise(across).alias(name))
    if need_before:
        fixed.append(
            ((F.col("__rn") > need_before) | F.lag(t, need_before).over(w2).isNotNull()).alias("_has_before")
        )
    if need_after:
        fixed.append(
            ((F.col("__rn") + need_after <= F.col("__cnt")) | F.lead(t, need_after).over(w2).isNotNull()).alias(
                "_has_after"
            )
        )
    edges = edges.select(*[c for c in df.columns], *fixed)
    return inner.select(*keep).unionByName(edges.select(*keep))


def lag_features(
    series: DataFrame,
    cols: Sequence[str] = ("cmi", "ghi"),
    lookback: int = 3,
    keys: Sequence[str] = ("site_id",),
    order_by: str = "cmi_ts",
    target_rows: int = DEFAULT_TARGET_ROWS,
) -> DataFrame:
    """Look-back columns ``v_lag_lookback`` ... ``v_lag_1`` for every variable, oldest first."""
    shifts = [(shift_name(v, -i), v, -i) for v in cols for i in range(lookback, 0, -1)]
    out = row_offsets(series, shifts, keys, order_by, target_rows=target_rows)
    return out.select(*keys, order_by, *[s[0] for s in shifts])


def lead_targets(
    series: DataFrame,
    cols: Sequence[str] = ("cmi", "ghi"),
    horizon: int = 2,
    keys: Sequence[str] = ("site_id",),
    order_by: str = "cmi_ts",
    target_rows: int = DEFAULT_TARGET_ROWS,
) -> DataFrame:
    """Target columns ``v_lead_0`` (the row itself) ... ``v_lead_{horizon-1}``."""
    shifts = [(shift_name(v, i), v, i) for v in cols for i in range(horizon)]
    out = row_offsets(series, shifts, keys, order_by, target_rows=target_rows)
    return out.select(*keys, order_by, *[s[0] for s in shifts])


def window_shifts(variables: Sequence[str], lookback: int, horizon: int, inputs=None, targets=None):
    """The shift list for look-back inputs and horizon targets, in the column order of the output."""
    inputs = list(variables if inputs is None else inputs)
    targets = list(variables if targets is None else targets)
    shifts = []
    for v in inputs:
        shifts += [(shift_name(v, -i), v, -i) for i in range(lookback, 0, -1)]
    for v in targets:
        shifts += [(shift_name(v, i), v, i) for i in range(horizon)]
    return shifts


def align_shifts(
    series: DataFrame,
    cols: Sequence[str] = ("cmi", "ghi"),
    lookback: int = 3,
    horizon: int = 2,
    keys: Sequence[str] = ("site_id",),
    order_by: str = "cmi_ts",
    target_rows: int = DEFAULT_TARGET_ROWS,
) -> DataFrame:
    """All shifted copies side by side for every row; edge rows keep nulls."""
    shifts = []
    for v in cols:
        shifts += window_shifts([v], lookback, horizon)
    out = row_offsets(series, shifts, keys, order_by, target_rows=target_rows)
    return out.select(*keys, order_by, *[s[0] for s in shifts])


def select_window_columns(
    aligned: DataFrame,
    inputs: Sequence[str] = ("ghi",),
    targets: Sequence[str] = ("ghi",),
    lookback: int = 3,
    horizon: int = 2,
    keys: Sequence[str] = ("site_id",),
    order_by: str = "cmi_ts",
) -> DataFrame:
    """Keep the chosen input lags and target leads of an aligned table."""
    names = [s[0] for s in window_shifts([], lookback, horizon, inputs, targets)]
    return aligned.select(*keys, order_by, *names)


def trim_edges(
    df: DataFrame,
    head: int = 3,
    tail: int = 1,
    keys: Sequence[str] = ("site_id",),
    order_by: str = "cmi_ts",
    target_rows: int = DEFAULT_TARGET_ROWS,
) -> DataFrame:
    """Drop each key's first ``head`` and last ``tail`` rows by position; inner nulls stay."""
    flagged = row_offsets(df, [], keys, order_by, need_before=head, need_after=tail, target_rows=target_rows)
    cond = F.lit(True)
    if head:
        cond = cond & F.col("_has_before")
    if tail:
        cond = cond & F.col("_has_after")
    return flagged.filter(cond).select(*df.columns)


def supervised_windows(
    series: DataFrame,
    inputs: Sequence[str] = ("ghi",),
    targets: Sequence[str] = ("ghi",),
    lookback: int = 3,
    horizon: int = 2,
    keys: Sequence[str] = ("site_id",),
    order_by: str = "cmi_ts",
    target_rows: int = DEFAULT_TARGET_ROWS,
) -> DataFrame:
    """Reframe a series as a supervised table: one row per anchor with ``lookback``
    earlier rows and ``horizon - 1`` later rows; nulls and NaN are kept."""
    shifts = window_shifts([], lookback, horizon, inputs, targets)
    out = row_offsets(
        series, shifts, keys, order_by, need_before=lookback, need_after=horizon - 1, target_rows=target_rows
    )
    cond = F.lit(True)
    if lookback:
        cond = cond & F.col("_has_before")
    if horizon > 1:
        cond = cond & F.col("_has_after")
    return out.filter(cond).select(*keys, order_by, *[s[0] for s in shifts])


def dedupe_readings(raw: DataFrame, keys: Sequence[str] = ("site_id", "cmi_ts")) -> DataFrame:
    """One row per key: the version with the greatest ``received_at``; ties keep the
    greatest ghi, then the greatest cmi (null below every number, NaN above).

    ``max`` over a struct compares field by field with exactly that order, and
    combines partially before the shuffle, so repeated keys are merged map-side.
    """
    best = F.max(F.struct("received_at", "ghi", "cmi")).alias("__best")
    return raw.groupBy(*keys).agg(best).select(
        *keys, F.col("__best.cmi").alias("cmi"), F.col("__best.ghi").alias("ghi"),
        F.col("__best.received_at").alias("received_at"),
    )


def duplicate_keys(raw: DataFrame, keys: Sequence[str] = ("site_id", "cmi_ts"),
                   values: Sequence[str] = ("cmi", "ghi", "received_at")) -> DataFrame:
    """Keys occurring in more than one row: ``n`` rows and ``versions`` distinct value triples
    (null equals null, NaN equals NaN)."""
    per_version = raw.groupBy(*keys, *values).agg(F.count(F.lit(1)).alias("__copies"))
    return (
        per_version.groupBy(*keys)
        .agg(F.sum("__copies").alias("n"), F.count(F.lit(1)).alias("versions"))
        .filter(F.col("n") > 1)
        .select(*keys, F.col("n").cast("long"), F.col("versions").cast("long"))
    )


def assert_unique_keys(raw: DataFrame, keys: Sequence[str] = ("site_id", "cmi_ts")) -> None:
    """Raise when a series key repeats (the strict check of a series index)."""
    dup = duplicate_keys(raw, keys).limit(1).collect()
    if dup:
        raise ValueError(f"series key repeats, e.g. {dup[0].asDict()}")


def validate_readings(raw: DataFrame, late_after_s: int = 3600) -> DataFrame:
    """Profile each site's raw readings: repeats, conflicting keys, missing and invalid values,
    late arrivals.  Three shrinking aggregations: whole rows, keys, sites."""
    whole = raw.groupBy("site_id", "cmi_ts", "cmi", "ghi", "received_at").agg(F.count(F.lit(1)).alias("c"))
    late = (F.unix_micros("received_at") - F.unix_micros("cmi_ts")) > late_after_s * 1_000_000

    def weighted(cond: Column) -> Column:
        return F.sum(F.when(cond, F.col("c")).otherwise(0))

    per_key = whole.groupBy("site_id", "cmi_ts").agg(
        F.sum("c").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        weighted(F.col("cmi").isNull()).alias("null_cmi"),
        weighted(F.col("ghi").isNull()).alias("null_ghi"),
        weighted(F.isnan("ghi")).alias("nan_ghi"),
        weighted(F.col("ghi") == -9999.0).alias("sentinel_ghi"),
        weighted(late).alias("late_rows"),
    )
    return per_key.groupBy("site_id").agg(
        F.sum("rows").cast("long").alias("rows"),
        (F.sum("rows") - F.sum("versions")).cast("long").alias("extra_copies"),
        F.count(F.lit(1)).cast("long").alias("keys"),
        F.sum(F.when(F.col("versions") > 1, 1).otherwise(0)).cast("long").alias("conflicting_keys"),
        F.sum("null_cmi").cast("long").alias("null_cmi"),
        F.sum("null_ghi").cast("long").alias("null_ghi"),
        F.sum("nan_ghi").cast("long").alias("nan_ghi"),
        F.sum("sentinel_ghi").cast("long").alias("sentinel_ghi"),
        F.sum("late_rows").cast("long").alias("late_rows"),
        F.min("cmi_ts").alias("first_ts"),
        F.max("cmi_ts").alias("last_ts"),
    )



#: Gaps are added up in stretches of about a second, which hold at most 2**20 different ones.
_STRETCH_BITS = 20


def gap_profile(series: DataFrame, keys: Sequence[str] = ("site_id",), order_by: str = "cmi_ts",
                percents: Sequence[int] = (50, 90, 99), target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """How far apart in time the successive rows of each series lie.

    Gives the number of ``readings`` and ``gaps``, the shortest and longest gap in seconds and, for each
    of ``percents``, the shortest gap that at least so many percent of the gaps do not exceed
    (``p50_s``, ...). ``longer_gaps`` counts the gaps above the first of these. The percentiles are exact.
    They come from counts per distinct gap, added up by stretches first, so no task holds a whole series.
    """
    keys = list(keys)
    after = row_offsets(series.select(*keys, order_by), [("__next", order_by, 1)], keys, order_by, target_rows=target_rows)
    gap = F.unix_micros("__next") - F.unix_micros(order_by)
    counts = materialize(after.groupBy(*keys, gap.alias("gap")).agg(F.count(F.lit(1)).alias("n")), "gaps")
    readings = counts.groupBy(*keys).agg(
        F.sum("n").alias("readings"), F.coalesce(F.sum(F.when(F.col("gap").isNotNull(), F.col("n"))), F.lit(0)).alias("gaps"),
        F.min("gap").alias("min"), F.max("gap").alias("max"))

    rows = counts.where("gap is not null").withColumn("stretch", F.shiftright("gap", _STRETCH_BITS))
    earlier = Window.partitionBy(*keys).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(*keys, "stretch").agg(F.sum("n").alias("held"))
    sums = sums.withColumn("before", F.coalesce(F.sum("held").over(earlier), F.lit(0))).drop("held")
    up_to = F.col("before") + F.sum("n").over(Window.partitionBy(*keys, "stretch").orderBy("gap"))
    ranked = rows.join(sums, [*keys, "stretch"]).withColumn("up_to", up_to).join(readings.select(*keys, "gaps"), keys)
    reached = lambda p, what: F.min(F.when(100 * F.col("up_to") >= p * F.col("gaps"), F.col(what)))
    found = ranked.groupBy(*keys).agg(*(reached(p, "gap").alias(f"p{p}") for p in percents), reached(percents[0], "up_to").alias("short"))
    seconds = lambda c: (F.col(c) / F.lit(1_000_000.0)).alias(f"{c}_s")
    return readings.join(found, keys, "left").select(
        *keys, "readings", "gaps", seconds("min"), *(seconds(f"p{p}") for p in percents), seconds("max"),
        F.coalesce(F.col("gaps") - F.col("short"), F.lit(0)).alias("longer_gaps"))


def hourly_means(series: DataFrame, values: Sequence[str], unusable: float = -9999.0, key: str = "site_id",
                 order_by: str = "cmi_ts") -> DataFrame:
    """Each series on a grid of UTC hours, from the hour of its first reading to that of its last.

    ``readings`` counts an hour's rows; each of ``values`` becomes the mean of those that are finite and not
    the ``unusable`` mark, null without any. Hours are never filled from others. Readings are added up by
    hour before a series is put in order, so a task orders hours, not readings.
    """
    hour_us = 3_600_000_000
    usable = lambda c: F.when(~F.isnan(c) & (F.abs(c) < float("inf")) & (F.col(c) != unusable), F.col(c))
    hours = series.groupBy(key, F.floor(F.unix_micros(order_by) / hour_us).alias("__hour")).agg(
        F.count(F.lit(1)).alias("readings"), *(F.avg(usable(c)).alias(c) for c in values))
    following = F.lead("__hour").over(Window.partitionBy(key).orderBy("__hour"))
    hours = hours.withColumn("__until", F.coalesce(following - 1, F.col("__hour")))
    # Each hour with readings also gives the empty hours that follow it.
    grid = hours.select("*", F.posexplode(F.sequence("__hour", "__until")).alias("__after", "__at"))
    own = F.col("__after") == 0
    return grid.select(
        key, F.timestamp_micros(F.col("__at") * hour_us).alias("hour_start"),
        F.when(own, F.col("readings")).otherwise(0).alias("readings"), *(F.when(own, F.col(c)).alias(c) for c in values))


def last_rows(series: DataFrame, n: int, value: str, keys: Sequence[str] = ("site_id",), order_by: str = "cmi_ts") -> DataFrame:
    """Each series' last ``order_by`` and its last ``n`` values, oldest first, fewer if it is shorter.

    Every task keeps only its own last ``n`` rows of a series before the shuffle."""
    latest = Window.partitionBy(*keys).orderBy(F.desc(order_by))
    kept = series.select(*keys, order_by, value).withColumn("__back", F.row_number().over(latest)).where(F.col("__back") <= n)
    rows = F.array_sort(F.collect_list(F.struct(F.col(order_by).alias("at"), F.col(value).alias("value"))))
    return kept.groupBy(*keys).agg(F.max(order_by).alias("last_ts"), rows.alias("__rows")).select(
        *keys, "last_ts", F.transform("__rows", lambda r: r["value"]).alias("x"))
