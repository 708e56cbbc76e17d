"""Detection queries against their SQL statements at sf0.01 and on the odd tables."""

import os

import pytest

from photonflow.plans import detection as dq
from tests.compare import assert_same

QUERIES = [
    "latest_inference", "explode_detections", "top_detections", "filter_detections", "read_label_map",
    "category_table", "attach_class_names", "stamp_detections", "format_detection_lines", "write_detection_log",
    "read_detection_log", "count_detections", "detections_by_class", "frame_detection_counts", "throughput_stats",
    "validate_frames", "video_detection_job", "object_appearances_job",
]


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql(spark, sf001, name):
    assert_same(getattr(dq, name)(spark, sf001), sf001, getattr(dq, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["top_detections", "format_detection_lines", "validate_frames", "count_detections", "object_appearances_job"])
def test_odd_tables(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    assert_same(getattr(dq, name)(spark, odd), odd, getattr(dq, name.upper() + "_SQL"))


def test_latency_quantiles_ranks(spark, sf001):
    import math

    import duckdb
    got = {r.video_id: r for r in dq.latency_quantiles(spark, sf001).collect()}
    lat = duckdb.sql(
        f"SELECT video_id, list((epoch_us(finished_at) - epoch_us(started_at)) / 1e6 ORDER BY 1) AS l "
        f"FROM '{sf001}/detector_outputs.parquet' WHERE finished_at IS NOT NULL GROUP BY 1"
    ).fetchall()
    assert set(got) == {v for v, _ in lat}
    for vid, values in lat:
        values = sorted(values)
        n = len(values)
        assert got[vid].runs == n
        for q, field in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * n)
            v = getattr(got[vid], field)
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) < 1e-9]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_appearances_join_across_ranges(spark, sf001):
    """Short ranges split nearly every run; the result must stay the same."""
    from photonflow.operators import appearances

    runs, log = dq.latest_inference(spark, sf001), dq.detections(spark, sf001)
    whole, cut = (appearances.appearances(runs, log, n).collect() for n in (10**9, 3))
    assert len(whole) == len(cut) and set(whole) == set(cut)
    placed = appearances.numbered_frames(runs, 3)
    assert placed.groupBy("video_id", "range").count().agg({"count": "max"}).first()[0] <= 3
