"""Detector factories for ``operators.frames.detect_objects``.

A factory is called once per Python worker and returns
``predict(images) -> [(boxes[n, 4], scores[n], classes[n]), ...]`` for a list of
``H x W x 3`` uint8 RGB arrays, with boxes as normalized ``ymin, xmin, ymax, xmax``.
"""

from __future__ import annotations

from functools import partial

import numpy as np

# Output tensor names of detectors exported from the TensorFlow Object Detection API.
SSD_OUTPUTS = ("detection_boxes", "detection_scores", "detection_classes", "num_detections")


def _onnx_predict(session, input_name, output_names, images):
    results = []
    for img in images:
        outs = session.run(list(output_names), {input_name: img[None].astype(np.uint8)})
        boxes, scores, classes = (np.asarray(o)[0] for o in outs[:3])
        n = int(np.asarray(outs[3]).reshape(-1)[0]) if len(outs) > 3 else len(scores)
        results.append((boxes[:n], scores[:n], classes[:n]))
    return results


def _load_onnx(path: str, output_names):
    import onnxruntime as ort

    session = ort.InferenceSession(path, providers=["CPUExecutionProvider"])
    return partial(_onnx_predict, session, session.get_inputs()[0].name, output_names)


def onnx_detector(path: str, output_names=SSD_OUTPUTS):
    """A factory running an ONNX object detector that takes one ``[1, H, W, 3]`` uint8 image and
    returns boxes, scores, classes and a detection count (the layout of SSD exports)."""
    return partial(_load_onnx, path, tuple(output_names))
