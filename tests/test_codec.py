"""Image decoding: hand-built files of every supported kind, and agreement with Spark's image source."""

import os
import struct
import zlib

import numpy as np
import pytest

from imgtune.functions import codec


def _chunk(kind: bytes, data: bytes) -> bytes:
    return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF)


def _filter_rows(raw: np.ndarray, bpp: int, kinds) -> bytes:
    """PNG-filter each row of ``raw`` (h, stride) with the given filter kinds."""
    out = bytearray()
    prior = np.zeros(raw.shape[1], dtype=np.int64)
    for r, row in enumerate(raw.astype(np.int64)):
        kind = kinds[r % len(kinds)]
        left = np.concatenate([np.zeros(bpp, dtype=np.int64), row[:-bpp]])
        upleft = np.concatenate([np.zeros(bpp, dtype=np.int64), prior[:-bpp]])
        if kind == 0:
            f = row
        elif kind == 1:
            f = row - left
        elif kind == 2:
            f = row - prior
        elif kind == 3:
            f = row - (left + prior) // 2
        else:
            p = left + prior - upleft
            pa, pb, pc = abs(p - left), abs(p - prior), abs(p - upleft)
            pred = np.where((pa <= pb) & (pa <= pc), left, np.where(pb <= pc, prior, upleft))
            f = row - pred
        out.append(kind)
        out += bytes((f % 256).astype(np.uint8))
        prior = row
    return bytes(out)


def make_png(samples: np.ndarray, color: int, kinds=(0,), palette=None, trns=None) -> bytes:
    h, w = samples.shape[:2]
    spp = samples.shape[2] if samples.ndim == 3 else 1
    raw = samples.reshape(h, w * spp).astype(np.uint8)
    body = _filter_rows(raw, spp, kinds)
    png = codec.PNG_SIGNATURE + _chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, color, 0, 0, 0))
    if palette is not None:
        png += _chunk(b"PLTE", palette.astype(np.uint8).tobytes())
    if trns is not None:
        png += _chunk(b"tRNS", bytes(trns))
    return png + _chunk(b"IDAT", zlib.compress(body)) + _chunk(b"IEND", b"")


def make_bmp(bgr: np.ndarray, top_down: bool = False) -> bytes:
    h, w, _ = bgr.shape
    stride = (w * 3 + 3) // 4 * 4
    rows = bgr if top_down else bgr[::-1]
    data = b"".join(r.astype(np.uint8).tobytes() + b"\0" * (stride - w * 3) for r in rows)
    header = struct.pack("<IiiHHIIiiII", 40, w, -h if top_down else h, 1, 24, 0, len(data), 2835, 2835, 0, 0)
    return b"BM" + struct.pack("<IHHI", 54 + len(data), 0, 0, 54) + header + data


RNG = np.random.default_rng(7)


@pytest.mark.parametrize("kinds", [(0,), (1,), (2,), (3,), (4,), (0, 1, 2, 3, 4)])
def test_png_colour_all_filters(kinds):
    rgb = RNG.integers(0, 256, (5, 7, 3))
    img = codec.decode(make_png(rgb, 2, kinds))
    assert (img.height, img.width, img.channels) == (5, 7, 3)
    assert np.array_equal(img.pixels, rgb[:, :, ::-1])


def test_png_grey_alpha_palette():
    grey = RNG.integers(0, 256, (4, 3))
    img = codec.decode(make_png(grey, 0, (4,)))
    assert img.channels == 1 and np.array_equal(img.pixels[:, :, 0], grey)
    rgba = RNG.integers(0, 256, (3, 4, 4))
    img = codec.decode(make_png(rgba, 6, (3,)))
    assert img.channels == 4 and np.array_equal(img.pixels, rgba[:, :, [2, 1, 0, 3]])
    ga = RNG.integers(0, 256, (2, 2, 2))
    img = codec.decode(make_png(ga, 4))
    assert img.channels == 1 and np.array_equal(img.pixels[:, :, 0], ga[:, :, 0])
    palette = np.array([[200, 100, 50], [0, 0, 0], [9, 8, 7]])
    index = np.array([[0, 1], [2, 0]])
    img = codec.decode(make_png(index, 3, palette=palette))
    assert img.channels == 3 and list(img.pixels[0, 0]) == [50, 100, 200]


def test_bmp_bottom_up_and_top_down():
    bgr = RNG.integers(0, 256, (3, 5, 3))
    for top_down in (False, True):
        img = codec.decode(make_bmp(bgr, top_down))
        assert img.channels == 3 and np.array_equal(img.pixels, bgr)


def test_flat_colour_and_junk():
    flat = np.zeros((2, 2, 3), dtype=np.uint8)
    flat[:, :] = (200, 100, 50)  # R, G, B
    for blob in (make_png(flat, 2), make_bmp(flat[:, :, ::-1].copy())):
        assert list(codec.decode(blob).pixels[0, 0]) == [50, 100, 200]
    good = make_png(flat, 2)
    # Made-up broken inputs for the test: truncated, empty, text, random bytes.
    for bad in (good[:-20], good[:40], b"", b"<html>not an image</html>", bytes(range(256)),
                make_bmp(flat)[:-5]):
        assert codec.decode(bad) is None


def _png_raw(rows, w, h, depth, color, interlace=0):
    body = b"".join(b"\x00" + r for r in rows)
    return (codec.PNG_SIGNATURE + _chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, depth, color, 0, 0, interlace))
            + _chunk(b"IDAT", zlib.compress(body)) + _chunk(b"IEND", b""))


def _low_bit_rows(values, depth):
    out = []
    for r in values:
        bits = np.unpackbits(r.astype(np.uint8)[:, None], axis=1)[:, 8 - depth:].reshape(-1)
        out.append(bytes(np.packbits(bits)))
    return out


def _bmp(pixel_rows, w, h, bpp, palette=None, top_down=False):
    stride = ((w * bpp + 31) // 32) * 4
    data = b"".join(r + b"\0" * (stride - len(r)) for r in (pixel_rows if top_down else pixel_rows[::-1]))
    pal = b"" if palette is None else b"".join(bytes([b, g, r, 0]) for r, g, b in palette)
    offset = 54 + len(pal)
    header = struct.pack("<IiiHHIIiiII", 40, w, -h if top_down else h, 1, bpp, 0, len(data), 2835, 2835,
                         0 if palette is None else len(palette), 0)
    return b"BM" + struct.pack("<IHHI", offset + len(data), 0, 0, offset) + header + pal + data


def _interlaced_png(rgb: np.ndarray) -> bytes:
    """An Adam7-interlaced 8-bit colour PNG of ``rgb`` (h, w, 3)."""
    h, w, _ = rgb.shape
    body = b""
    for r0, c0, dr, dc in codec.ADAM7_PASSES:
        sub = rgb[r0::dr, c0::dc]
        if sub.shape[0] == 0 or sub.shape[1] == 0:
            continue
        body += b"".join(b"\x00" + row.astype(np.uint8).tobytes() for row in sub)
    return (codec.PNG_SIGNATURE + _chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, 2, 0, 0, 1))
            + _chunk(b"IDAT", zlib.compress(body)) + _chunk(b"IEND", b""))
