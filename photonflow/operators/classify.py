"""Image classification: decoded images, per-class splits, a featurizer + random forest
pipeline, predictions and accuracy figures."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from photonflow.ml.featurizers import ImageFeaturizer, features_column
from photonflow.operators.sampling import split_by_draw
from photonflow.session import materialize
from photonflow.sources.images import decode_images

IMAGE_COLS = ["path", "label", "height", "width", "nChannels", "mode", "data"]


def decoded_labelled(labelled_files: DataFrame) -> DataFrame:
    """Decode every labelled file (``path, label, length, content``); ``decoded`` marks success."""
    return decode_images(labelled_files.filter(F.col("label").isNotNull()), ["path", "label", "length"])


def read_images(decoded: DataFrame) -> DataFrame:
    return decoded.filter("decoded").select(*IMAGE_COLS)


def undecodable_images(decoded: DataFrame) -> DataFrame:
    return decoded.filter(~F.col("decoded")).select("path", "label", "length")


def union_classes(images: DataFrame, labels=(1, 2, 3, 4, 5)) -> DataFrame:
    """Concatenate the per-class tables by column name, keeping duplicates."""
    parts = [images.filter(F.col("label") == n).select("path", "label", "height", "width", "data") for n in labels]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def split_per_class(images: DataFrame, train_fraction: float = 0.9, seed: int = 42) -> DataFrame:
    """Each image is train with probability ``train_fraction``, fixed by seed and path (so roughly
    90/10 within every class, whatever the partitioning)."""
    return split_by_draw(images, ["path"], train_fraction, seed)


def with_image_struct(images: DataFrame) -> DataFrame:
    return images.withColumn(
        "image", F.struct(F.col("path").alias("origin"), "height", "width", "nChannels", "mode", "data")
    )


def featurize_images(images: DataFrame, model_name: str = "color_stats") -> DataFrame:
    return with_image_struct(images).select("path", "label", features_column("image", model_name).alias("features"))


def photo_features(photos: DataFrame, model_name: str) -> tuple[DataFrame, DataFrame]:
    """Features of every photo file (``path, content``), rated or not, and the paths that cannot be decoded."""
    decoded = materialize(decode_images(photos, ["path"]), "decoded-photos")
    features = features_column("image", model_name).cast("array<float>").alias("features")
    return with_image_struct(decoded.where("decoded")).select("path", features), decoded.where("not decoded").select("path")


def image_pipeline(model_name: str = "color_stats", seed: int = 7, **forest_params) -> Pipeline:
    """Featurizer then a random forest with MLlib's defaults (20 trees, depth 5, 32 bins, Gini)."""
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", seed=seed, **forest_params)
    return Pipeline(stages=[ImageFeaturizer(inputCol="image", outputCol="features", modelName=model_name), forest])


def fit_image_model(train: DataFrame, model_name: str = "color_stats", seed: int = 7) -> PipelineModel:
    return image_pipeline(model_name, seed).fit(with_image_struct(train).select("path", "label", "image"))


def fit_classifier(features: DataFrame, seed: int = 7, **params):
    """Random forest on an ``array<double>`` or vector ``features`` column."""
    df = features
    if dict(features.dtypes)["features"].startswith("array"):
        df = features.withColumn("features", array_to_vector("features"))
    return RandomForestClassifier(labelCol="label", featuresCol="features", seed=seed, **params).fit(df)


def classify_images(model: PipelineModel, images: DataFrame) -> DataFrame:
    scored = model.transform(with_image_struct(images))
    return scored.select(
        "path", "label", F.col("prediction").cast("double"), vector_to_array("probability").alias("probability")
    )


def suggest_classes(model: PipelineModel, images: DataFrame) -> DataFrame:
    """The class that the model finds most probable for each image, and that probability (``confidence``)."""
    scored = model.transform(with_image_struct(images))
    return scored.withColumn("prediction", F.col("prediction").cast("double")).withColumn(
        "confidence", F.array_max(vector_to_array("probability")))


def judge_unseen(images: DataFrame, model_name: str = "color_stats", parts: int = 10, split_seed: int = 42,
                 seed: int = 7) -> DataFrame:
    """Judge every image by a classifier that has seen neither it nor a copy of it.

    The images are divided into ``parts`` by a hash of their size and pixels, and each part is judged by
    a forest trained on the others. ``label_probability`` is its probability for the image's own label,
    0 if it has not seen that label. Images without any others to learn from get no prediction.
    """
    part = F.pmod(F.xxhash64(F.lit(split_seed), "height", "width", "data"), F.lit(parts)).alias("part")
    features = features_column("image", model_name).alias("features")
    rows = materialize(with_image_struct(images).select("path", "label", part, features), "judged-images")
    rows = rows.withColumn("features", array_to_vector("features"))
    own = F.get(vector_to_array("probability"), F.col("label"))
    judged = []
    for held in sorted(r["part"] for r in rows.select("part").distinct().collect()):
        others, these = rows.where(F.col("part") != held), rows.where(F.col("part") == held)
        if others.isEmpty():
            scored = these.withColumns({"prediction": F.lit(None).cast("double"), "own": F.lit(0.0)})
        else:
            scored = fit_classifier(others, seed).transform(these).withColumn("own", own)
        judged.append(scored.select("path", "label", "prediction", F.coalesce("own", F.lit(0.0)).alias("label_probability")))
    empty = images.select("path", "label", F.lit(0.0).alias("prediction"), F.lit(0.0).alias("label_probability")).limit(0)
    return reduce(DataFrame.union, judged, empty)


def prediction_report(scored: DataFrame) -> DataFrame:
    return scored.select("path", "label", "prediction")


def preview_predictions(report: DataFrame, n: int = 200) -> DataFrame:
    """The ``n`` rows with the smallest paths, in path order (a top-k, no global sort)."""
    return report.orderBy("path").limit(n)


def accuracy(scored: DataFrame) -> DataFrame:
    correct = F.sum((F.col("prediction") == F.col("label").cast("double")).cast("long"))
    return scored.agg(
        F.count(F.lit(1)).cast("long").alias("images"), F.coalesce(correct, F.lit(0)).cast("long").alias("correct")
    ).withColumn("accuracy", F.when(F.col("images") > 0, F.col("correct") / F.col("images")))


def class_accuracy(scored: DataFrame) -> DataFrame:
    correct = F.sum((F.col("prediction") == F.col("label").cast("double")).cast("long"))
    return scored.groupBy("label").agg(
        F.count(F.lit(1)).cast("long").alias("images"), correct.cast("long").alias("correct")
    ).withColumn("accuracy", F.col("correct") / F.col("images"))


def confusion_counts(scored: DataFrame) -> DataFrame:
    return scored.groupBy("label", "prediction").agg(F.count(F.lit(1)).cast("long").alias("images"))
