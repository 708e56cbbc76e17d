"""Pixel kernels used inside Arrow-batched UDFs: box outlines with captions."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# Outline colours cycled by class id, as (blue, green, red) since frames are stored BGR.
PALETTE = [
    (0, 255, 0), (255, 0, 0), (0, 0, 255), (0, 255, 255), (255, 0, 255), (255, 255, 0),
    (0, 128, 255), (255, 128, 0), (128, 0, 255), (128, 255, 0), (0, 255, 128), (255, 0, 128),
]


# Capital letters, digits and signs of captions, 3 pixels wide: a digit for each of five rows, whose bits are its pixels.
GLYPHS = {
    "A": "25755", "B": "65656", "C": "34443", "D": "65556", "E": "74647", "F": "74644", "G": "34553", "H": "55755",
    "I": "72227", "J": "11152", "K": "55655", "L": "44447", "M": "57755", "N": "65555", "O": "25552", "P": "65644",
    "Q": "25563", "R": "65655", "S": "34216", "T": "72222", "U": "55557", "V": "55552", "W": "55775", "X": "55255",
    "Y": "55222", "Z": "71247", "0": "75557", "1": "26227", "2": "61247", "3": "61216", "4": "55711", "5": "74616",
    "6": "34757", "7": "71222", "8": "75757", "9": "75716", "%": "51245", "-": "00700", " ": "00000", "?": "61202",
}
CAPTION_ROWS = 6


def caption_ink(text: str) -> np.ndarray:
    """The inked pixels of one line of text, 6 rows high; characters without a glyph become ``?``."""
    ink = np.zeros((CAPTION_ROWS, 4 * len(text) + 1), dtype=bool)
    for i, char in enumerate(text.upper()[: len(text)]):
        for y, row in enumerate(GLYPHS.get(char, GLYPHS["?"])):
            ink[y, 4 * i + 1 : 4 * i + 4] = [int(row) & bit for bit in (4, 2, 1)]
    return ink


def class_colour(class_id: int, channels: int) -> np.ndarray:
    c = PALETTE[int(class_id) % len(PALETTE)] if class_id is not None else (255, 255, 255)
    out = np.zeros(channels, dtype=np.uint8)
    out[: min(3, channels)] = c[: min(3, channels)]
    if channels == 4:
        out[3] = 255
    return out


def draw_boxes(
    pixels: np.ndarray,
    boxes: np.ndarray,
    class_ids: np.ndarray,
    thickness: int = 8,
    captions: Sequence[str] | None = None,
) -> np.ndarray:
    """Draw box outlines (normalized ``ymin, xmin, ymax, xmax``) ``thickness`` pixels wide.

    Outlines grow inwards from the box edge, clipped to the frame.  Each box's
    caption stands on a bar in its colour, above the box or, at the frame's upper
    edge, inside it.  Returns a new array.
    """
    img = pixels.copy()
    h, w = img.shape[:2]
    ch = img.shape[2] if img.ndim == 3 else 1
    view = img.reshape(h, w, ch)
    for k, ((ymin, xmin, ymax, xmax), cid) in enumerate(zip(boxes, class_ids)):
        if not np.all(np.isfinite([ymin, xmin, ymax, xmax])):
            continue
        top = int(np.clip(round(ymin * h), 0, h - 1))
        bottom = int(np.clip(round(ymax * h), 0, h - 1))
        left = int(np.clip(round(xmin * w), 0, w - 1))
        right = int(np.clip(round(xmax * w), 0, w - 1))
        if bottom < top or right < left:
            continue
        colour = class_colour(cid, ch)
        t = max(1, int(thickness))
        view[top : min(top + t, bottom + 1), left : right + 1] = colour
        view[max(bottom - t + 1, top) : bottom + 1, left : right + 1] = colour
        view[top : bottom + 1, left : min(left + t, right + 1)] = colour
        view[top : bottom + 1, max(right - t + 1, left) : right + 1] = colour
        if captions is not None:
            y = top - CAPTION_ROWS if top >= CAPTION_ROWS else top
            ink = caption_ink(captions[k])[: h - y, : w - left]
            bar = view[y : y + ink.shape[0], left : left + ink.shape[1]]
            bar[:] = colour
            bar[ink, : min(3, ch)] = 0
    return img
