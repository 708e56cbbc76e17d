"""Image classification jobs over the labelled files of ``photo_files``.

Labelled files are decoded, split about 90/10 within each class by a seeded
hash of the path, featurized, and a random forest is fitted on the training
images; the test images are predicted and scored.  Each public function takes
``(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from photonflow.functions.text import normalize_blanks, raw_rating
from photonflow.operators import classify as clf
from photonflow.operators.labeling import rating_label
from photonflow.session import checkpoint_root, materialize, scratch_path
from photonflow.sources.images import decode_images
from photonflow.sources.tables import table

MODEL_NAME = "color_stats"
SPLIT_SEED = 42
FOREST_SEED = 7
SCORED_CLASS = 5


def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_root(spark)
    files = table(spark, data_dir, "photo_files")
    labelled = files.select(
        "path", "length", "content", rating_label(normalize_blanks(raw_rating("content"))).alias("label")
    )
    return clf.decoded_labelled(labelled).checkpoint()


def images(spark: SparkSession, data_dir: str) -> DataFrame:
    return clf.read_images(_decoded(spark, data_dir))


def split_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return clf.split_per_class(images(spark, data_dir), 0.9, SPLIT_SEED)


def _fitted(split: DataFrame) -> PipelineModel:
    return clf.fit_image_model(split.filter(F.col("split") == "train"), MODEL_NAME, FOREST_SEED)


def read_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return images(spark, data_dir)


def undecodable_images(spark: SparkSession, data_dir: str) -> DataFrame:
    bad = clf.undecodable_images(_decoded(spark, data_dir))
    path = scratch_path(spark, "undecodable_images")
    bad.select(F.col("path").alias("value")).write.mode("overwrite").text(path)
    return bad


def union_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return clf.union_classes(images(spark, data_dir))


def split_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_images(spark, data_dir).select("path", "label", "split")


def featurize_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return clf.featurize_images(images(spark, data_dir), MODEL_NAME)


def fit_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the forest on training-image features; report each feature's importance."""
    split = split_images(spark, data_dir)
    feats = clf.featurize_images(split.filter(F.col("split") == "train"), MODEL_NAME)
    model = clf.fit_classifier(feats, FOREST_SEED)
    importances = model.featureImportances.toArray().tolist()
    return spark.createDataFrame(
        [(i, float(v)) for i, v in enumerate(importances)], "feature int, importance double"
    )


def fit_image_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit featurizer + forest as one model, save it, and list its stages as saved."""
    path = scratch_path(spark, "image_model")
    _fitted(split_images(spark, data_dir)).write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    return spark.createDataFrame(
        [(i, type(s).__name__, s.uid, path) for i, s in enumerate(loaded.stages)],
        "stage int, kind string, uid string, model_path string",
    )


def classify_images(spark: SparkSession, data_dir: str) -> DataFrame:
    split = split_images(spark, data_dir)
    model = _fitted(split)
    return clf.classify_images(model, split.filter(F.col("split") == "test").drop("split"))


def score_class(spark: SparkSession, data_dir: str) -> DataFrame:
    split = split_images(spark, data_dir)
    model = _fitted(split)
    chosen = split.filter(F.col("label") == SCORED_CLASS)
    scored = model.transform(clf.with_image_struct(chosen))
    return scored.select("path", "label", "split", F.col("prediction").cast("double"))


def prediction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return clf.prediction_report(classify_images(spark, data_dir))


def preview_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return clf.preview_predictions(prediction_report(spark, data_dir), 200)


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return clf.accuracy(classify_images(spark, data_dir))


def class_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return clf.class_accuracy(classify_images(spark, data_dir))


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return clf.confusion_counts(classify_images(spark, data_dir))


def image_classification_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode (dropping undecodable files), split, fit, save the model, predict the test
    images, show up to 200 predictions and print the accuracy."""
    root = scratch_path(spark, "image_classification_job")
    split = split_images(spark, data_dir)
    model = _fitted(split)
    model.write().overwrite().save(f"{root}/model")
    scored = clf.classify_images(model, split.filter(F.col("split") == "test").drop("split")).checkpoint()
    clf.preview_predictions(clf.prediction_report(scored), 200).show(200, truncate=False)
    acc = clf.accuracy(scored).collect()[0]
    print(f"accuracy of predictions: {acc.accuracy} ({acc.correct} of {acc.images})")
    return clf.prediction_report(scored)


def rating_review_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every rated photo by a classifier that never saw it, and print the accuracy over all.

    Where ``prediction`` differs from ``label``, the rating is doubtful."""
    judged = clf.judge_unseen(images(spark, data_dir), MODEL_NAME, split_seed=SPLIT_SEED, seed=FOREST_SEED)
    judged = materialize(judged, "rating-review")
    acc = clf.accuracy(judged).first()
    print(f"accuracy over all rated photos: {acc.accuracy} ({acc.correct} of {acc.images})")
    return judged


def unrated_photos_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a class for every photo without a usable rating, by the classifier that learned from the rated
    ones. The paths of files that are no complete image are written to a ``rejected`` output."""
    root = scratch_path(spark, "unrated_photos_job")
    rating = normalize_blanks(raw_rating("content"))
    unrated = table(spark, data_dir, "photo_files").select("path", "content", rating.alias("rating"))
    unrated = unrated.where(rating_label("rating").isNull())
    decode_images(unrated, ["path", "rating"]).write.parquet(f"{root}/decoded")
    decoded = spark.read.parquet(f"{root}/decoded")
    decoded.where("not decoded").select("path").write.parquet(f"{root}/rejected")
    model = _fitted(split_images(spark, data_dir))
    return clf.suggest_classes(model, decoded.where("decoded")).select("path", "rating", "prediction", "confidence")
