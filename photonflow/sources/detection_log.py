"""The detection log as headerless text lines, and its parser."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# time,score,class id,name — split at the first three commas; the name may hold commas.
LINE_PATTERN = r"^([^,]*),([^,]*),([^,]*),(.*)$"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def write_detection_log(lines: DataFrame, path: str, mode: str = "overwrite") -> None:
    """One text line per detection, replacing any earlier log at ``path``."""
    lines.select(F.col("line").alias("value")).write.mode(mode).text(path)


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).select(F.col("value").alias("line"))


def parse_detection_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed, rejected): typed rows for lines that parse, and the raw lines that do not."""
    line = F.col("line")
    part = [F.regexp_extract(line, LINE_PATTERN, i) for i in range(1, 5)]
    parsed = lines.select(
        line,
        F.try_to_timestamp(part[0], F.lit(TIME_FORMAT)).alias("detected_at"),
        F.expr(f"try_cast(regexp_extract(line, '{LINE_PATTERN}', 2) AS FLOAT)").alias("score"),
        F.expr(f"try_cast(regexp_extract(line, '{LINE_PATTERN}', 3) AS INT)").alias("class_id"),
        F.when(part[3] != "", part[3]).alias("class_name"),
        line.rlike(LINE_PATTERN).alias("__shape"),
    )
    ok = (
        F.col("__shape") & F.col("detected_at").isNotNull() & F.col("score").isNotNull() & F.col("class_id").isNotNull()
        & part[0].rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{6})?$")
    )
    good = parsed.filter(ok).select("detected_at", "score", "class_id", "class_name")
    bad = parsed.filter(~ok | ok.isNull()).select("line")
    return good, bad
