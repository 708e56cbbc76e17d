"""Image featurizers as ``pyspark.ml`` stages.

``ImageFeaturizer`` turns an image struct column (Spark's image schema) into a
feature vector inside an iterator pandas UDF, so the model behind it is loaded
once per task and applied to Arrow batches.  Two model kinds:

* ``color_stats`` - colour moments, coarse-grid colour means and per-channel
  histograms, computed with NumPy.  Needs no weights.
* ``onnx:<path>`` - a pretrained network exported to ONNX (for example an
  InceptionV3 feature extractor), run with ONNX Runtime on a nearest-neighbour
  resize of the image to the network's input size. ``network_name`` adds how the
  network wants its pixels: size, scaling and channel order.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import parse_qsl, urlencode

import numpy as np
import pandas as pd
from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param.shared import HasInputCol, HasOutputCol, Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from photonflow.ml.cache import load_once
from photonflow.sources.files import read_file

HIST_BINS = 4
GRID = 2


def color_stats(pixels: np.ndarray) -> np.ndarray:
    """Channel means and deviations, ``GRID x GRID`` cell means and ``HIST_BINS``-bin histograms, in [0, 1]."""
    img = pixels.astype(np.float64) / 255.0
    h, w, c = img.shape
    flat = img.reshape(-1, c)
    feats = [flat.mean(axis=0), flat.std(axis=0)]
    ys = np.array_split(np.arange(h), GRID)
    xs = np.array_split(np.arange(w), GRID)
    for yy in ys:
        for xx in xs:
            cell = img[np.ix_(yy, xx)] if len(yy) and len(xx) else np.zeros((1, 1, c))
            feats.append(cell.reshape(-1, c).mean(axis=0))
    for ch in range(c):
        hist, _ = np.histogram(flat[:, ch], bins=HIST_BINS, range=(0.0, 1.0))
        feats.append(hist / max(1, flat.shape[0]))
    return np.concatenate(feats)


def network_name(path: str, size: tuple[int, int] | None = None, offset: float = 0.0, scale: float = 1 / 255,
                 channels: str = "rgb") -> str:
    """The model name of a network file with the input it expects.

    A pixel value ``v`` enters as ``(v - offset) * scale``; ``channels`` is ``rgb`` or ``bgr``. ``size``
    (height, width) is needed only if the file leaves it open. InceptionV3, which wants -1 to 1, takes an
    offset and a scale of 127.5 and 1 / 127.5.
    """
    settings = {"offset": offset, "scale": scale, "channels": channels}
    if size:
        settings |= {"height": size[0], "width": size[1]}
    return f"onnx:{path}?{urlencode(settings)}"


class _OnnxModel:
    def __init__(self, name: str):
        import onnxruntime as ort

        path, _, settings = name.partition("?")
        given = dict(parse_qsl(settings))
        self.offset, self.scale = float(given.get("offset", 0)), float(given.get("scale", 1 / 255))
        self.order = {"rgb": slice(None, None, -1), "bgr": slice(None)}[given.get("channels", "rgb")]
        self.session = ort.InferenceSession(read_file(path), providers=["CPUExecutionProvider"])
        inp = self.session.get_inputs()[0]
        self.name = inp.name
        shape = inp.shape
        self.channels_first = len(shape) == 4 and shape[1] in (1, 3)
        fixed = shape[2:4] if self.channels_first else shape[1:3]
        self.size = [int(given.get(k, 0)) or s for k, s in zip(("height", "width"), fixed)]
        if not all(isinstance(s, int) and s > 0 for s in self.size):
            raise ValueError(f"{path} leaves its input size open; give it as a setting")

    def __call__(self, pixels: np.ndarray) -> np.ndarray:
        (th, tw), (h, w) = self.size, pixels.shape[:2]
        near = pixels[np.arange(th) * h // th][:, np.arange(tw) * w // tw]
        values = ((near[:, :, self.order].astype(np.float64) - self.offset) * self.scale).astype(np.float32)
        x = values.transpose(2, 0, 1)[None] if self.channels_first else values[None]
        out = self.session.run(None, {self.name: x})[0]
        return np.asarray(out, dtype=np.float64).reshape(-1)


def _load(model_name: str):
    if model_name == "color_stats":
        return color_stats
    if model_name.startswith("onnx:"):
        return _OnnxModel(model_name[len("onnx:"):])
    raise ValueError(f"unknown image model {model_name!r}")


def features_column(image: str, model_name: str):
    """A column of ``array<double>`` features for the image struct column ``image``."""

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def featurize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        model = load_once(("featurizer", model_name), lambda: _load(model_name))
        for img in batches:
            out = []
            for h, w, c, data in zip(img["height"], img["width"], img["nChannels"], img["data"]):
                px = np.frombuffer(data, dtype=np.uint8).reshape(int(h), int(w), int(c))[:, :, :3]
                out.append(model(px).tolist())
            yield pd.Series(out)

    return featurize(F.col(image))


class ImageFeaturizer(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Image struct column to a feature ``Vector`` column with a named model."""

    modelName = Param(Params._dummy(), "modelName", "color_stats or onnx:<path>", TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCol: str = "image", outputCol: str = "features", modelName: str = "color_stats"):
        super().__init__()
        self._setDefault(inputCol="image", outputCol="features", modelName="color_stats")
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        feats = features_column(self.getInputCol(), self.getOrDefault(self.modelName))
        return dataset.withColumn(self.getOutputCol(), array_to_vector(feats))
