"""Labelling rated photos: scan, read the XMP rating, route into class folders.

Every step is a column expression over the scanned file table; the only
Python is the byte-for-byte copy of each labelled file, done by executor tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from photonflow.functions.text import normalize_blanks, path_segment, raw_rating
from photonflow.session import checkpoint_root
from photonflow.sources.files import create_folders, write_files
from photonflow.sources.snapshots import Update

#: Under this name the current class folders are listed in their root's manifest.
CLASSES = "classes"

# The exact rating strings that name a class, and the class each names.
CLASS_RATINGS = {"1": 1, "2": 2, "3": 3, "4": 4, "5": 5}


def scan_image_files(files: DataFrame) -> DataFrame:
    """Folder and name of each file (last two '/'-separated segments of ``path``, as stored)."""
    return files.select(
        "path", path_segment("path", 2).alias("folder"), path_segment("path", 1).alias("name"),
        "modificationTime", "length",
    )


def extract_rating(files: DataFrame) -> DataFrame:
    return files.select("path", raw_rating("content").alias("raw_rating"))


def normalize_rating(ratings: DataFrame) -> DataFrame:
    return ratings.select("path", normalize_blanks("raw_rating").alias("rating"))


def rating_label(rating, classes: dict[str, int] | None = None):
    """The class of a normalized rating when it is exactly one of the class strings, else null."""
    classes = CLASS_RATINGS if classes is None else classes
    mapping = F.create_map(*[x for k, v in classes.items() for x in (F.lit(k), F.lit(v))])
    rating = F.col(rating) if isinstance(rating, str) else rating
    return F.when(rating.isin(list(classes)), F.element_at(mapping, rating)).cast("int")


def label_from_rating(ratings: DataFrame, classes: dict[str, int] | None = None) -> DataFrame:
    return ratings.select("path", "rating", rating_label("rating", classes).alias("label"))


def label_files(files: DataFrame, classes: dict[str, int] | None = None) -> DataFrame:
    """One row per file: path, folder, name, normalized rating, label (null when unlabelled), length."""
    rating = normalize_blanks(raw_rating("content"))
    rows = files.select(
        "path", path_segment("path", 2).alias("folder"), path_segment("path", 1).alias("name"),
        rating.alias("rating"), "length",
    )
    return rows.withColumn("label", rating_label("rating", classes))


def unlabeled_files(labelled: DataFrame) -> DataFrame:
    return labelled.filter(F.col("label").isNull()).select("path", "folder", "name", "rating")


def label_counts(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("folder", "label").agg(
        F.count(F.lit(1)).cast("long").alias("files"), F.sum("length").cast("long").alias("bytes")
    )


def name_collisions(labelled: DataFrame) -> DataFrame:
    """Labelled files sharing a base name within one class folder, which plain copies would overwrite."""
    kept = labelled.filter(F.col("label").isNotNull())
    return (
        kept.groupBy("label", "name")
        .agg(F.count(F.lit(1)).cast("long").alias("files"), F.array_sort(F.collect_list("path")).alias("paths"))
        .filter(F.col("files") > 1)
    )


def class_file_names(labelled: DataFrame) -> DataFrame:
    """The name each labelled file gets in its class folder: its own name, or, when another
    labelled file of the same class has the same name, the name with a tag from its source
    path's hash before the extension."""
    kept = labelled.filter(F.col("label").isNotNull())
    dup = kept.groupBy("label", "name").agg(F.count(F.lit(1)).alias("__same"))
    tag = F.substring(F.sha2(F.col("path"), 256), 1, 12)
    stem = F.regexp_extract("name", r"^(.*?)(\.[^.]*)?$", 1)
    ext = F.regexp_extract("name", r"^(.*?)(\.[^.]*)?$", 2)
    renamed = F.concat(stem, F.lit("~"), tag, ext)
    return kept.join(dup, ["label", "name"]).withColumn(
        "out_name", F.when(F.col("__same") > 1, renamed).otherwise(F.col("name"))
    ).drop("__same")


def write_by_label(files: DataFrame, labelled: DataFrame, root: str, mode: str = "overwrite") -> DataFrame:
    """Copy each labelled file into the class folder ``cat<label>`` under ``root`` now, in one Spark job.

    Returns (path, label, out_path, length), checkpointed so that later actions never copy again.
    All class folders are created, also those that get no file.

    ``overwrite`` writes a new set of class folders and makes it current once all files are there, so a
    photo whose rating has changed is found under its new class only, and a writer that stops early
    changes nothing. Replaced sets stay on disk. ``append`` and ``ignore`` add to the current set; with
    ``error`` there must be none."""
    spark = files.sparkSession
    checkpoint_root(spark)
    update = Update(spark, root)
    held = update.paths(CLASSES)
    if held and mode in ("error", "errorifexists"):
        raise FileExistsError(root)
    folders = [f"cat{c}" for c in CLASS_RATINGS.values()]
    fresh = mode == "overwrite" or not held
    target = update.folder(CLASSES) if fresh else held[folders[0]].rsplit("/", 1)[0]
    if fresh:
        for folder in folders:
            update.replace(CLASSES, folder)
        create_folders(spark, target, folders)
    named = class_file_names(labelled).select(
        "path", "label", F.concat(F.lit("cat"), F.col("label").cast("string"), F.lit("/"), F.col("out_name")).alias("rel_path")
    )
    with_bytes = named.join(files.select("path", "content"), "path")
    written = write_files(with_bytes, target, mode).checkpoint()
    if fresh:
        update.publish()
    return named.join(written, "rel_path").select("path", "label", "out_path", "length")


def rating_changes(before: DataFrame, now: DataFrame) -> DataFrame:
    """How the labels of photos changed between two deliveries: ``added``, ``removed``, ``moved`` or ``kept``."""
    old = before.where("label is not null").select("path", F.col("label").alias("old_label"))
    new = now.where("label is not null").select("path", F.col("label").alias("new_label"))
    change = (
        F.when(F.col("old_label").isNull(), "added").when(F.col("new_label").isNull(), "removed")
        .when(F.col("old_label") != F.col("new_label"), "moved").otherwise("kept")
    )
    return old.join(new, "path", "full").select("path", "old_label", "new_label", change.alias("change"))


def write_unlabeled(labelled: DataFrame, path: str) -> None:
    """Rewrite the list of unlabelled base names, one line per file."""
    labelled.filter(F.col("label").isNull()).select(F.col("name").alias("value")).write.mode("overwrite").text(path)
