"""Text column expressions: log-line fields and XMP rating extraction, all JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fraction digits tried when printing a float as its shortest round-trip decimal.
MAX_FRACTION_DIGITS = 17


def timestamp_text(col: Column | str) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` plus ``.ffffff`` unless the microseconds are zero (session clock: UTC)."""
    col = F.col(col) if isinstance(col, str) else col
    base = F.date_format(col, "yyyy-MM-dd HH:mm:ss")
    micros = F.pmod(F.unix_micros(col), F.lit(1_000_000))
    return F.when(micros == 0, base).otherwise(F.concat(base, F.lit("."), F.lpad(micros.cast("string"), 6, "0")))


def float_text(col: Column | str) -> Column:
    """Shortest decimal text that reads back as the same float, without exponent (``0.6``, ``0.875``, ``1.0``).

    The first number of fraction digits whose rounding converts back to the
    same float is the shortest; rounding the exact value picks the closest such
    decimal.
    """
    col = F.col(col) if isinstance(col, str) else col
    d = col.cast("double")
    out = F.when(col.isNull(), F.lit(None).cast("string")).when(F.isnan(col), F.lit("nan"))
    out = out.when(d == float("inf"), F.lit("inf")).when(d == float("-inf"), F.lit("-inf"))
    for p in range(1, MAX_FRACTION_DIGITS + 1):
        out = out.when(F.round(d, p).cast("float") == col, F.format_string(f"%.{p}f", d))
    return out.otherwise(col.cast("string"))


# The two forms of the XMP rating property: element <xmp:Rating>V</xmp:Rating> and attribute xmp:Rating="V".
RATING_PATTERN = r'<xmp:Rating>([^<]*)</xmp:Rating>|xmp:Rating="([^"]*)"'


def raw_rating(content: Column | str) -> Column:
    """The earliest XMP rating value of a file's bytes, exactly as written; null when absent.

    Bytes are read one character each (ISO-8859-1), so any file decodes.
    """
    content = F.col(content) if isinstance(content, str) else content
    text = F.decode(content, "ISO-8859-1")
    whole = F.regexp_extract(text, RATING_PATTERN, 0)
    element = F.regexp_extract(text, RATING_PATTERN, 1)
    attribute = F.regexp_extract(text, RATING_PATTERN, 2)
    return (
        F.when(content.isNull() | (whole == ""), F.lit(None).cast("string"))
        .when(F.startswith(whole, F.lit("<")), element)
        .otherwise(attribute)
    )


def normalize_blanks(col: Column | str) -> Column:
    """Trim spaces, tabs, CR and LF at both ends; collapse inner runs of spaces and tabs to one space."""
    col = F.col(col) if isinstance(col, str) else col
    trimmed = F.regexp_replace(col, r"^[ \t\r\n]+|[ \t\r\n]+$", "")
    return F.regexp_replace(trimmed, r"[ \t]+", " ")


def path_segment(path: Column | str, from_end: int) -> Column:
    """The ``from_end``-th '/'-separated segment from the end (1 = last), as stored."""
    path = F.col(path) if isinstance(path, str) else path
    return F.element_at(F.split(path, "/"), -from_end)
