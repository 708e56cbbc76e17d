"""PNG decoding to Spark's image layout (rows top first, pixels as B, G, R[, A] bytes).

A small NumPy/zlib kernel run inside Arrow batches: it checks the signature,
chunk CRCs and the end chunk, inflates the image data and undoes the row
filters.  Truncated or corrupt files, and files that are not PNGs, decode to
``None``.  Interlaced (Adam7) files are not supported and also give ``None``.
"""

from __future__ import annotations

import struct
import zlib
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Spark image modes (OpenCV type codes): one, three and four 8-bit channels.
MODE_GRAY, MODE_BGR, MODE_BGRA = 0, 16, 24
_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}


def _chunks(buf: bytes):
    pos = len(SIGNATURE)
    while pos + 12 <= len(buf):
        (length,) = struct.unpack(">I", buf[pos : pos + 4])
        kind = buf[pos + 4 : pos + 8]
        end = pos + 12 + length
        if end > len(buf):
            return
        data = buf[pos + 8 : pos + 8 + length]
        (crc,) = struct.unpack(">I", buf[pos + 8 + length : end])
        if zlib.crc32(kind + data) & 0xFFFFFFFF != crc:
            return
        yield kind, data
        if kind == b"IEND":
            return
        pos = end


def _paeth(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    p = a + b - c
    pa, pb, pc = np.abs(p - a), np.abs(p - b), np.abs(p - c)
    return np.where((pa <= pb) & (pa <= pc), a, np.where(pb <= pc, b, c))


def _unfilter(rows: np.ndarray, bpp: int) -> np.ndarray:
    """Undo the row filters of equal-sized images (image, row, filter type and bytes).

    A pixel needs those to its left, above, and above left. So all pixels of one diagonal, in all images,
    are restored at once, and an image takes as many steps as its height and width together.
    """
    count, height, stride = rows.shape[0], rows.shape[1], rows.shape[2] - 1
    width = stride // bpp
    kinds, filtered = rows[:, :, 0], rows[:, :, 1:].reshape(count, height, width, bpp)
    # One row and column of zeros stand before the first ones.
    out = np.zeros((count, height + 1, width + 1, bpp), dtype=np.int16)
    for diagonal in range(height + width - 1):
        y = np.arange(max(0, diagonal - width + 1), min(height, diagonal + 1))
        x = diagonal - y
        left, up, corner = out[:, y + 1, x], out[:, y, x + 1], out[:, y, x]
        kind = kinds[:, y, None]
        expected = np.select([kind == 1, kind == 2, kind == 3, kind == 4],
                             [left, up, (left + up) >> 1, _paeth(left, up, corner)], 0)
        out[:, y + 1, x + 1] = (filtered[:, y, x] + expected) & 255
    return out[:, 1:, 1:].astype(np.uint8)


class _Parsed(NamedTuple):
    height: int
    width: int
    depth: int
    colour: int
    palette: np.ndarray | None
    alpha: np.ndarray | None
    rows: np.ndarray

    @property
    def bpp(self) -> int:
        return _CHANNELS[self.colour] * self.depth // 8


def _parse(buf: bytes | None) -> _Parsed | None:
    """The header and the still filtered rows of a whole, supported file."""
    if not buf or bytes(buf[:8]) != SIGNATURE:
        return None
    buf = bytes(buf)
    header = palette = alpha = None
    idat = []
    ended = False
    for kind, data in _chunks(buf):
        if kind == b"IHDR":
            header = struct.unpack(">IIBBBBB", data[:13]) if len(data) >= 13 else None
        elif kind == b"PLTE":
            palette = np.frombuffer(data, dtype=np.uint8, count=len(data) // 3 * 3).reshape(-1, 3)
        elif kind == b"tRNS":
            alpha = np.frombuffer(data, dtype=np.uint8)
        elif kind == b"IDAT":
            idat.append(data)
        elif kind == b"IEND":
            ended = True
    if header is None or not ended or not idat:
        return None
    width, height, depth, colour, _, _, interlace = header
    if interlace != 0 or colour not in _CHANNELS or depth not in (8, 16) or width == 0 or height == 0:
        return None
    if colour == 3 and (depth != 8 or palette is None):
        return None
    bpp = _CHANNELS[colour] * depth // 8
    try:
        raw = zlib.decompress(b"".join(idat))
    except zlib.error:
        return None
    size = height * (width * bpp + 1)
    if len(raw) < size:
        return None
    rows = np.frombuffer(raw, dtype=np.uint8, count=size).reshape(height, -1)
    if rows[:, 0].max() > 4:
        return None
    return _Parsed(height, width, depth, colour, palette, alpha, rows)


def _as_image(png: _Parsed, px: np.ndarray):
    """Restored samples (row, column, bytes of a pixel) in Spark's image layout."""
    height, width, depth, colour, palette, alpha, _ = png
    if depth == 16:
        px = px[:, :, 0::2]
    if colour == 3:
        idx = px[:, :, 0]
        if idx.max(initial=0) >= len(palette):
            return None
        rgb = palette[idx]
        if alpha is not None:
            a = np.full(len(palette), 255, dtype=np.uint8)
            a[: len(alpha)] = alpha[: len(palette)]
            px, colour = np.dstack([rgb, a[idx]]), 6
        else:
            px, colour = rgb, 2
    if colour == 0:
        return height, width, 1, MODE_GRAY, px.tobytes()
    if colour == 4:
        g = px[:, :, 0]
        px, colour = np.dstack([g, g, g, px[:, :, 1]]), 6
    if colour == 2:
        return height, width, 3, MODE_BGR, np.ascontiguousarray(px[:, :, ::-1]).tobytes()
    bgra = np.dstack([px[:, :, 2], px[:, :, 1], px[:, :, 0], px[:, :, 3]])
    return height, width, 4, MODE_BGRA, np.ascontiguousarray(bgra).tobytes()


def decode_pngs(files: Sequence[bytes | None]) -> list[tuple | None]:
    """``(height, width, nChannels, mode, data)`` in Spark's image layout for each file, or ``None``.
    Images of one size are decoded side by side."""
    parsed = [_parse(f) for f in files]
    alike = defaultdict(list)
    for i, png in enumerate(parsed):
        if png is not None:
            alike[png.rows.shape, png.bpp].append(i)
    images: list[tuple | None] = [None] * len(parsed)
    for (_, bpp), group in alike.items():
        for i, px in zip(group, _unfilter(np.stack([parsed[i].rows for i in group]), bpp)):
            images[i] = _as_image(parsed[i], px)
    return images


def decode_png(buf: bytes | None) -> tuple | None:
    return decode_pngs([buf])[0]
