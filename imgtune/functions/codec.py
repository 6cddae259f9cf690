"""Decoding of image file contents into interleaved B, G, R(, A) bytes.

A small per-row helper that runs inside Arrow batches on the executors. It
reads PNG (8- and 16-bit, grey, grey with alpha, colour, palette, colour with
alpha, interlaced or not) and uncompressed BMP (1, 4, 8, 24 and 32 bits). The
format is found from the bytes, never from the file name. Anything else, or an
incomplete file, decodes to ``None``.

The result follows Spark's image schema: grey images (with or without alpha)
have one channel (mode 0), colour three (mode 16) and colour with alpha four
(mode 24); pixels run left to right, rows top to bottom, channels B, G, R(, A).
"""

from __future__ import annotations

import struct
import zlib
from typing import NamedTuple

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"

# OpenCV type codes Spark's image schema uses for 1, 3 and 4 byte channels.
MODE_BY_CHANNELS = {1: 0, 3: 16, 4: 24}

# Adam7 interlacing passes: (row start, column start, row step, column step).
ADAM7_PASSES = [(0, 0, 8, 8), (0, 4, 8, 8), (4, 0, 8, 4), (0, 2, 4, 4),
                (2, 0, 4, 2), (0, 1, 2, 2), (1, 0, 2, 1)]


class Decoded(NamedTuple):
    height: int
    width: int
    channels: int
    pixels: np.ndarray  # uint8, shape (height, width, channels), channels B, G, R(, A)


def decode(content: bytes | None) -> Decoded | None:
    """Decode PNG or BMP bytes; ``None`` when they are not a complete image."""
    if not content:
        return None
    try:
        if content[:8] == PNG_SIGNATURE:
            return _decode_png(content)
        if content[:2] == b"BM":
            return _decode_bmp(content)
    except (ValueError, zlib.error, struct.error, IndexError, KeyError):
        return None
    return None


# ---------------------------------------------------------------- PNG

def _unfilter(raw: memoryview, height: int, stride: int, bpp: int) -> np.ndarray:
    """Undo the per-row PNG filters; ``raw`` holds height * (1 + stride) bytes."""
    out = np.zeros((height, stride), dtype=np.uint8)
    prior = np.zeros(stride, dtype=np.uint8)
    for r in range(height):
        start = r * (stride + 1)
        kind = raw[start]
        row = np.frombuffer(raw[start + 1:start + 1 + stride], dtype=np.uint8)
        if kind == 0:
            cur = row.copy()
        elif kind == 1:
            if stride % bpp:
                raise ValueError("bad stride")
            cur = (np.cumsum(row.reshape(-1, bpp).astype(np.int64), axis=0) & 255)
            cur = cur.astype(np.uint8).reshape(-1)
        elif kind == 2:
            cur = (row.astype(np.int16) + prior).astype(np.uint8)
        elif kind in (3, 4):
            cur = _unfilter_sequential(kind, row.tolist(), prior.tolist(), bpp)
        else:
            raise ValueError("unknown PNG filter")
        out[r] = cur
        prior = cur
    return out


def _unfilter_sequential(kind: int, row: list, prior: list, bpp: int) -> np.ndarray:
    out = [0] * len(row)
    for i, f in enumerate(row):
        a = out[i - bpp] if i >= bpp else 0
        b = prior[i]
        if kind == 3:
            out[i] = (f + ((a + b) >> 1)) & 255
        else:
            c = prior[i - bpp] if i >= bpp else 0
            p = a + b - c
            pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
            pred = a if (pa <= pb and pa <= pc) else (b if pb <= pc else c)
            out[i] = (f + pred) & 255
    return np.array(out, dtype=np.uint8)


def _samples(rows: np.ndarray, width: int, channels: int, depth: int) -> np.ndarray:
    """Unpack filtered-out rows into (h, w, channels) sample values."""
    h = rows.shape[0]
    if depth == 8:
        return rows[:, :width * channels].reshape(h, width, channels)
    if depth == 16:
        wide = rows[:, :width * channels * 2].reshape(h, width * channels, 2).astype(np.uint16)
        return (wide[:, :, 0] * 256 + wide[:, :, 1]).reshape(h, width, channels)
    bits = np.unpackbits(rows, axis=1)
    bits = bits[:, :width * depth].reshape(h, width, depth)
    weights = (1 << np.arange(depth - 1, -1, -1)).astype(np.uint16)
    return (bits * weights).sum(axis=2).astype(np.uint16).reshape(h, width, 1)


def _decode_png(buf: bytes) -> Decoded | None:
    pos = 8
    header = None
    idat = []
    palette = None
    trns = None
    ended = False
    n = len(buf)
    while pos + 12 <= n:
        length, ctype = struct.unpack(">I4s", buf[pos:pos + 8])
        data_end = pos + 8 + length
        if data_end + 4 > n:
            return None
        data = buf[pos + 8:data_end]
        crc = struct.unpack(">I", buf[data_end:data_end + 4])[0]
        if zlib.crc32(ctype + data) & 0xFFFFFFFF != crc:
            return None
        if ctype == b"IHDR":
            header = struct.unpack(">IIBBBBB", data)
        elif ctype == b"IDAT":
            idat.append(data)
        elif ctype == b"PLTE":
            palette = np.frombuffer(data, dtype=np.uint8).reshape(-1, 3)
        elif ctype == b"tRNS":
            trns = data
        elif ctype == b"IEND":
            ended = True
            break
        pos = data_end + 4
    if header is None or not ended or not idat:
        return None
    width, height, depth, color, comp, filt, interlace = header
    if width == 0 or height == 0 or comp != 0 or filt != 0 or interlace not in (0, 1):
        return None
    samples_per_pixel = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}[color]
    if depth not in (1, 2, 4, 8, 16) or (color in (2, 4, 6) and depth < 8) or (color == 3 and depth > 8):
        return None
    inflater = zlib.decompressobj()
    raw = inflater.decompress(b"".join(idat))
    if not inflater.eof:
        return None
    bits_pp = samples_per_pixel * depth
    bpp = max(1, bits_pp // 8)
    view = memoryview(raw)

    if interlace == 0:
        stride = (width * bits_pp + 7) // 8
        if len(raw) < height * (stride + 1):
            return None
        rows = _unfilter(view, height, stride, bpp)
        samples = _samples(rows, width, samples_per_pixel, depth)
    else:
        samples = np.zeros((height, width, samples_per_pixel),
                           dtype=np.uint16 if depth == 16 else np.uint8)
        offset = 0
        for r0, c0, dr, dc in ADAM7_PASSES:
            ph = (height - r0 + dr - 1) // dr
            pw = (width - c0 + dc - 1) // dc
            if ph <= 0 or pw <= 0:
                continue
            stride = (pw * bits_pp + 7) // 8
            size = ph * (stride + 1)
            if len(raw) < offset + size:
                return None
            rows = _unfilter(view[offset:offset + size], ph, stride, bpp)
            samples[r0::dr, c0::dc] = _samples(rows, pw, samples_per_pixel, depth)
            offset += size

    # Bytes as Spark's image source gives them: grey keeps the low byte of a
    # 16-bit sample, colour rounds 16-bit samples to 8 bits, and grey below 8
    # bits is stretched to 0-255 and returned as three equal channels.
    if color in (0, 4) and depth == 16:
        samples8 = (samples & 255).astype(np.uint8)
    elif depth == 16:
        samples8 = ((samples.astype(np.uint32) * 255 + 32767) // 65535).astype(np.uint8)
    elif depth < 8 and color == 0:
        stretched = (samples.astype(np.uint16) * 255 // ((1 << depth) - 1)).astype(np.uint8)
        return Decoded(height, width, 3, np.repeat(stretched, 3, axis=2))
    else:
        samples8 = samples.astype(np.uint8)

    if color == 0:
        return Decoded(height, width, 1, samples8)
    if color == 4:
        # Spark's image source types an image by its colour space: grey with
        # alpha is a one-channel grey image.
        return Decoded(height, width, 1, samples8[:, :, :1].copy())
    if color == 2:
        return Decoded(height, width, 3, samples8[:, :, ::-1].copy())
    if color == 6:
        return Decoded(height, width, 4, samples8[:, :, [2, 1, 0, 3]].copy())
    # Palette.
    if palette is None:
        return None
    index = samples[:, :, 0].astype(np.int64)
    if index.max() >= len(palette):
        return None
    rgb = palette[index]
    bgr = rgb[:, :, ::-1]
    if trns is not None:
        alpha_table = np.full(len(palette), 255, dtype=np.uint8)
        t = np.frombuffer(trns, dtype=np.uint8)[:len(palette)]
        alpha_table[:len(t)] = t
        return Decoded(height, width, 4, np.concatenate([bgr, alpha_table[index][:, :, None]], axis=2))
    return Decoded(height, width, 3, bgr.copy())


# ---------------------------------------------------------------- BMP

def _decode_bmp(buf: bytes) -> Decoded | None:
    if len(buf) < 26:
        return None
    offset = struct.unpack("<I", buf[10:14])[0]
    header_size = struct.unpack("<I", buf[14:18])[0]
    if header_size == 12:
        width, height, planes, bits = struct.unpack("<HHHH", buf[18:26])
        compression = 0
        palette_entry = 3
    elif header_size >= 40:
        width, height, planes, bits, compression = struct.unpack("<iiHHI", buf[18:34])
        palette_entry = 4
    else:
        return None
    if compression not in (0, 3) or width <= 0 or height == 0:
        return None
    if compression == 3 and bits not in (16, 32):
        return None
    if bits not in (1, 4, 8, 24, 32):
        return None
    bottom_up = height > 0
    h = abs(height)
    stride = ((width * bits + 31) // 32) * 4
    if offset + stride * h > len(buf):
        return None
    data = np.frombuffer(buf, dtype=np.uint8, count=stride * h, offset=offset).reshape(h, stride)
    if bottom_up:
        data = data[::-1]
    if bits == 24:
        pixels = data[:, :width * 3].reshape(h, width, 3)
        return Decoded(h, width, 3, pixels.copy())
    if bits == 32:
        pixels = data[:, :width * 4].reshape(h, width, 4)
        return Decoded(h, width, 3, pixels[:, :, :3].copy())
    # Palette images.
    colours = 1 << bits
    table_start = 14 + header_size
    if header_size >= 40:
        used = struct.unpack("<I", buf[46:50])[0]
        if used:
            colours = used
    table = np.frombuffer(buf, dtype=np.uint8, count=colours * palette_entry,
                          offset=table_start).reshape(colours, palette_entry)[:, :3]
    if bits == 8:
        index = data[:, :width].astype(np.int64)
    else:
        unpacked = np.unpackbits(data, axis=1)[:, :width * bits].reshape(h, width, bits)
        weights = (1 << np.arange(bits - 1, -1, -1))
        index = (unpacked * weights).sum(axis=2)
    if index.max() >= colours:
        return None
    return Decoded(h, width, 3, table[index].copy())


# ---------------------------------------------------------------- pixel helpers

def to_bgr(image: Decoded) -> np.ndarray:
    """Three-channel B, G, R pixels: grey is repeated, alpha dropped."""
    px = image.pixels
    if image.channels == 1:
        return np.repeat(px, 3, axis=2)
    return px[:, :, :3]


def interleaved_bytes(image: Decoded) -> bytes:
    return np.ascontiguousarray(image.pixels).tobytes()
