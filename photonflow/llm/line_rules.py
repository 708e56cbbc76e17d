"""Line-first cleaning rules for web text, as column expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_LOST_SHARE = 0.5
#: A line fails if ASCII punctuation marks exceed this share of its characters.
MAX_MARK_SHARE = 0.15
#: A line longer than this without any sentence mark fails.
UNPUNCTUATED_CHARS = 80
#: Marks that end or join sentences in the common scripts. Thai and Lao are written without any.
SENTENCE = r"[.!?…:;。！？｡।॥؟۔؛։።፧။។།\p{IsThai}\p{IsLao}]"
#: Short link texts with arrows between them. French and German quotations have the opposite mark too.
TRAIL = r"^[^«»‹›]{1,40}(?:[»›][^«»‹›]{1,40})+$"
#: Page furniture and licence notices: a line fails that has one of them in every ``NOTICE_CHARS`` characters.
NOTICE_CHARS = 250
BOILERPLATE = (
    r"(?i)\b(?:all rights reserved|licen[sc]ed under|released under|copyright|privacy policy"
    r"|terms of (?:use|service)|cookies?|subscribe to|sign up|log ?in|click here|javascript)\b|©"
)
MENU = r"(?i)^\s*(?:home|menu|next|previous|back to top|skip to content)\s*$"
SPACE = r"[\x20\x09-\x0D]+"
SOLID = r"[^\x20\x09-\x0D]"


def _sorted_windows(words: Column) -> Column:
    """The hash and place of each window of three words, equal windows side by side."""
    last = F.size(words) - 2
    windows = F.transform(
        F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>")),
        lambda i: F.struct(
            F.xxhash64(F.element_at(words, i), F.element_at(words, i + 1), F.element_at(words, i + 2)).alias("h"),
            i.alias("i"),
        ),
    )
    return F.sort_array(windows)


def line_fails(line: Column) -> Column:
    """Whether a line breaks the punctuation, navigation or boilerplate rule; blank lines do not."""
    size = F.length(line)
    separated = (line.contains("|") & line.rlike(r"\|[^|]*\|")) | ((line.contains("»") | line.contains("›")) & line.rlike(TRAIL))
    return (
        ((size > UNPUNCTUATED_CHARS) & ~line.rlike(SENTENCE))
        | separated
        | ((size <= NOTICE_CHARS) & line.rlike(MENU))
        | ((size > 0) & (F.regexp_count(line, F.lit(BOILERPLATE)) * NOTICE_CHARS >= size))
        | ((size > 3) & (F.regexp_count(line, F.lit(r"\p{Punct}")) > MAX_MARK_SHARE * size))
    )


def clean_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                max_lost_share: float = MAX_LOST_SHARE) -> DataFrame:
    """One row per document with its counts, its cleaned text and the verdict.

    Every line is judged on its own; failing lines are removed. A document is kept unless it fails
    the base rules (fewer than ``MIN_WORDS`` words, or more than half of its words in repeated
    three-word windows) or loses more than ``max_lost_share`` of its characters with the removed
    lines. A null text counts as empty, which fails the base rules. Rows are judged one by one, in
    place: no row meets another, so nothing is shuffled and repeated rows are returned as they are.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))
    split = rows.select(
        "doc_id", "text",
        F.array_remove(F.split("text", SPACE), "").alias("words"),
        F.split("text", "\n").alias("lines"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
    )
    judged = split.select(
        "doc_id", "text", "n_symbols",
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("words").cast("long").alias("n_words"),
        F.filter("lines", lambda x: x.rlike(SOLID)).alias("worded"),
        F.filter("lines", lambda x: ~line_fails(x)).alias("passed"),
        _sorted_windows(F.col("words")).alias("windows"),
    )
    w = F.col("windows")
    repeated = F.filter(
        w,
        lambda x, k: ((k > 0) & (F.get(w, k - 1)["h"] == x["h"])) | F.coalesce(F.get(w, k + 1)["h"] == x["h"], F.lit(False)),
    )
    counted = judged.select(
        "doc_id", "text", "n_words", "word_chars", "n_symbols",
        (F.size("worded") - F.size(F.array_distinct("worded"))).cast("long").alias("n_dup_lines"),
        F.size(F.array_distinct(F.flatten(F.transform(repeated, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))
        .cast("long").alias("n_repeat_words"),
        F.array_join("passed", "\n").alias("clean_text"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    lost = 1 - F.length("clean_text") / F.greatest(F.length("text"), F.lit(1))
    return counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (lost <= max_lost_share)).alias("kept"),
        lost.alias("lost_share"), "clean_text",
    )
