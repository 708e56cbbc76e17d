"""Physical-plan properties the operators are built for."""

import os

from photonflow.plans import detection as dq
from photonflow.plans import forecasting as fq


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_class_names_are_broadcast(spark, sf0001):
    plan = physical(dq.attach_class_names(spark, sf0001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_detection_log_stays_in_the_jvm(spark, sf0001):
    plan = physical(dq.format_detection_lines(spark, sf0001))
    for python_node in ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas", "PythonUDF"):
        assert python_node not in plan


def test_row_level_windows_are_bucketed(spark, sf0001):
    plan = physical(fq.supervised_windows(spark, sf0001))
    windows = [line for line in plan.splitlines() if "Window [" in line and "lag(" in line]
    assert windows
    # The first pass over every row is partitioned by (site, bucket), never by site alone.
    assert any("__bucket" in line for line in windows)


def test_dedupe_combines_before_the_shuffle(spark, sf0001):
    plan = physical(fq.clean_series(spark, sf0001))
    assert "partial_max" in plan


def test_scans_prune_columns(spark, data_root):
    plan = physical(dq.throughput_stats(spark, os.path.join(data_root, "sf0.001")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "detection_scores" not in scan and "detection_boxes" not in scan
