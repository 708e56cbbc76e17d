"""Photo labelling jobs over ``photo_files`` (a binary-file listing of the photo drop folder).

Each file's XMP rating is read from its bytes; the exact ratings 1 to 5 label
it, and labelled files are copied byte for byte into class folders ``cat1`` to
``cat5``; the names of all other files go to a text list.  Each public function
takes ``(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from photonflow.operators import labeling as lab
from photonflow.session import scratch_path
from photonflow.sources.files import list_files
from photonflow.sources.snapshots import current_paths
from photonflow.sources.tables import table


def photos(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "photo_files")


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab.label_files(photos(spark, data_dir))


def scan_image_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab.scan_image_files(photos(spark, data_dir))


def extract_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab.extract_rating(photos(spark, data_dir))


def normalize_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab.normalize_rating(extract_rating(spark, data_dir))


def label_from_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab.label_from_rating(normalize_rating(spark, data_dir))


def unlabeled_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab.unlabeled_files(labelled(spark, data_dir))


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab.label_counts(labelled(spark, data_dir))


def name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab.name_collisions(labelled(spark, data_dir))


def file_photos(files: DataFrame, class_root: str, unlabeled_path: str, mode: str = "overwrite") -> tuple[DataFrame, DataFrame]:
    """Label every file, copy labelled ones into the class folders under ``class_root``, rewrite the
    unlabelled name list; returns (per-file labels, copies written). Run again on photos that were rated
    anew, it brings the same folders up to date."""
    rows = lab.label_files(files).checkpoint()
    written = lab.write_by_label(files, rows, class_root, mode)
    lab.write_unlabeled(rows, unlabeled_path)
    return rows, written


def photo_labelling_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "photo_labelling_job")
    rows, _ = file_photos(photos(spark, data_dir), f"{root}/classes", f"{root}/unlabeled")
    return rows.select("path", "folder", "name", "rating", "label")


def write_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "write_by_label")
    files = photos(spark, data_dir)
    return lab.write_by_label(files, lab.label_files(files), root)


def write_unlabeled(spark: SparkSession, data_dir: str) -> DataFrame:
    path = scratch_path(spark, "write_unlabeled")
    lab.write_unlabeled(labelled(spark, data_dir), path)
    return spark.read.text(path).select(F.col("value").alias("name"))


def read_class_folders(spark: SparkSession, class_root: str, with_content: bool = False) -> DataFrame:
    """Files in the current class folders under ``class_root`` with the label their folder names."""
    root = class_root.rstrip("/")
    folders = [p[len(root) + 1:] for p in current_paths(spark, root, lab.CLASSES)]
    listed = list_files(spark, root, folders, with_content)
    label = F.regexp_extract("folder", r"(?:^|/)cat([1-5])$", 1).cast("int")
    cols = [F.col("path").alias("out_path"), label.alias("label")] + ([F.col("content")] if with_content else [])
    return listed.select(*cols)


def label_from_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "label_from_folder")
    file_photos(photos(spark, data_dir), f"{root}/classes", f"{root}/unlabeled")
    return read_class_folders(spark, f"{root}/classes")


SCAN_IMAGE_FILES_SQL = """
SELECT path, string_split(path, '/')[-2] AS folder, string_split(path, '/')[-1] AS name, modificationTime, length
FROM photo_files
"""
