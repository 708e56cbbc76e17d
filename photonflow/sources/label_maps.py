"""Label maps in protobuf text format (``item { id: … name: … display_name: … }``) as a table.

Parsing is column expressions over each file's whole text: comments are
stripped outside quoted strings, items are cut out with one regular expression
and numbered with ``posexplode``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

QUOTED = r'"(?:[^"\\]|\\.)*"'
ITEM = r'item\s*\{((?:[^{}"]|' + QUOTED + r')*)\}'


def _string_field(body, field: str):
    pattern = r'(?:^|[^A-Za-z0-9_])' + field + r'\s*:\s*"((?:[^"\\]|\\.)*)"'
    return F.when(body.rlike(pattern), F.regexp_extract(body, pattern, 1))


def parse_label_maps(files: DataFrame) -> DataFrame:
    """``(path, content)`` rows to one row per item: path, pos, id, name, display_name."""
    no_comments = F.regexp_replace("content", "(" + QUOTED + r")|#[^\n]*", "$1")
    items = files.select("path", F.posexplode(F.regexp_extract_all(no_comments, F.lit(ITEM), 1)).alias("pos", "body"))
    body = F.col("body")
    id_pattern = r"(?:^|[^A-Za-z0-9_])id\s*:\s*(-?[0-9]+)"
    return items.select(
        "path",
        F.col("pos").cast("int"),
        F.when(body.rlike(id_pattern), F.regexp_extract(body, id_pattern, 1)).cast("int").alias("id"),
        _string_field(body, "name").alias("name"),
        _string_field(body, "display_name").alias("display_name"),
    )


def read_label_map(spark: SparkSession, path: str) -> DataFrame:
    """Read label-map files (one whole text per file) and parse them."""
    files = spark.read.text(path, wholetext=True).select(F.input_file_name().alias("path"), F.col("value").alias("content"))
    return parse_label_maps(files)
