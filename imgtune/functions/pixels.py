"""Pixel arithmetic on decoded images: resizing, tensors and normalisation.

Per-image NumPy helpers called inside Arrow batches.
"""

from __future__ import annotations

import numpy as np

# Per-channel means subtracted before the network, for B, G and R.
BGR_MEAN = (104.0, 117.0, 123.0)
# Per-channel scales the centred values are divided by, for B, G and R.
BGR_STD = (1.0, 1.0, 1.0)


def nearest_sample(bgr: np.ndarray, side: int) -> np.ndarray:
    """Sample ``side`` x ``side`` pixels: row floor(y*H/side), column floor(x*W/side)."""
    h, w = bgr.shape[:2]
    rows = (np.arange(side) * h) // side
    cols = (np.arange(side) * w) // side
    return bgr[rows][:, cols]


def bilinear_resize(bgr: np.ndarray, side: int) -> np.ndarray:
    """Bilinear rescale to ``side`` x ``side`` with half-pixel centres.

    Edges are clamped and results rounded half up, so an image already at the
    target size is unchanged and every output byte lies between the smallest
    and largest input byte of its channel.
    """
    h, w = bgr.shape[:2]
    if h == side and w == side:
        return bgr.copy()

    def axis(n_in: int):
        pos = (np.arange(side) + 0.5) * (n_in / side) - 0.5
        pos = np.clip(pos, 0.0, n_in - 1)
        lo = np.floor(pos).astype(np.int64)
        hi = np.minimum(lo + 1, n_in - 1)
        return lo, hi, pos - lo

    r0, r1, fr = axis(h)
    c0, c1, fc = axis(w)
    img = bgr.astype(np.float64)
    top = img[r0][:, c0] * (1 - fc)[None, :, None] + img[r0][:, c1] * fc[None, :, None]
    bottom = img[r1][:, c0] * (1 - fc)[None, :, None] + img[r1][:, c1] * fc[None, :, None]
    out = top * (1 - fr)[:, None, None] + bottom * fr[:, None, None]
    return np.clip(np.floor(out + 0.5), 0, 255).astype(np.uint8)


def resize(bgr: np.ndarray, side: int, method: str = "bilinear") -> np.ndarray:
    if method == "bilinear":
        return bilinear_resize(bgr, side)
    if method == "nearest":
        return nearest_sample(bgr, side)
    raise ValueError(f"unknown resize method {method!r}")


def to_chw(bgr: np.ndarray) -> np.ndarray:
    """(H, W, 3) bytes to a (3, H, W) float array, values 0-255, not rescaled."""
    return np.ascontiguousarray(bgr.transpose(2, 0, 1)).astype(np.float32)


def normalize(chw: np.ndarray, mean=BGR_MEAN, std=BGR_STD) -> np.ndarray:
    """(value - mean[c]) / std[c] for each channel c of a (3, H, W) tensor."""
    m = np.asarray(mean, dtype=np.float32)[:, None, None]
    s = np.asarray(std, dtype=np.float32)[:, None, None]
    return ((chw - m) / s).astype(np.float32)
