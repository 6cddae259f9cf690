"""Forward and backward passes of the network's layer kinds, on NumPy batches.

Activations are (N, C, H, W) for images and (N, F) after the flatten. All
arithmetic is float64. These helpers run inside Arrow batches on executors;
Spark distributes the rows and adds up the gradients.

Layer kinds:

* ``convolution`` -- cross-correlation with a (out, in, k, k) kernel, stride
  and zero padding, plus a bias per output channel;
* ``relu``        -- max(x, 0); its gradient is 0 at 0;
* ``max_pool``    -- k x k maximum with stride k, the output side rounded up
  (odd sides are padded with minus infinity); the gradient of a window goes
  to its first maximum in row-major order;
* ``flatten``     -- (C, H, W) to C*H*W features in (channel, row, column) order;
* ``linear``      -- x W^T + b;
* ``dropout``     -- zeroes a unit with probability ``rate`` and scales the
  others by 1/(1-rate) when training, identity when scoring;
* ``log_softmax`` -- x - logsumexp(x), taking the row maximum out first.
"""

from __future__ import annotations

import numpy as np


def _padded(x: np.ndarray, pad: int) -> np.ndarray:
    """``x`` as one contiguous array with ``pad`` zeros around each image. Small batches make ``np.pad`` costly."""
    if not pad:
        return np.ascontiguousarray(x)
    n, c, h, w = x.shape
    out = np.zeros((n, c, h + 2 * pad, w + 2 * pad), dtype=x.dtype)
    out[:, :, pad:pad + h, pad:pad + w] = x
    return out


def conv_forward(x: np.ndarray, w: np.ndarray, b: np.ndarray, stride: int = 1, pad: int = 1):
    n, c, h, wd = x.shape
    out_c, _, kh, kw = w.shape
    xp = _padded(x, pad)
    ho, wo = (h + 2 * pad - kh) // stride + 1, (wd + 2 * pad - kw) // stride + 1
    image, channel, row, column = xp.strides
    # Each kernel row is copied as one item, which takes less time than value by value.
    rows = np.ndarray((n, ho, wo, c, kh), f"V{kw * xp.itemsize}", xp,
                      strides=(image, row * stride, column * stride, channel, row))
    cols = np.ascontiguousarray(rows.reshape(n * ho * wo, c * kh)).view(xp.dtype)
    out = cols @ w.reshape(out_c, -1).T + b
    return out.reshape(n, ho, wo, out_c).transpose(0, 3, 1, 2), cols


def conv_by_taps(x: np.ndarray, w: np.ndarray, b: np.ndarray, pad: int = 1, columns: int = 2048) -> np.ndarray:
    """``conv_forward`` of one (C, H, W) image with stride 1, in its own precision and little memory.

    The padded image is one long row per channel, in which every kernel place is
    the same row read from another offset. So nothing is unfolded: each place adds
    one matrix product, over ``columns`` output pixels at a time.
    """
    c, h, wd = x.shape
    out_c, _, kh, kw = w.shape
    width, rows = wd + 2 * pad, h + 2 * pad - kh + 1
    flat = np.zeros((c, (h + 2 * pad) * width + kw - 1), dtype=x.dtype)
    flat[:, :(h + 2 * pad) * width].reshape(c, -1, width)[:, pad:pad + h, pad:pad + wd] = x
    taps = np.ascontiguousarray(w.transpose(2, 3, 0, 1), dtype=x.dtype)
    out = np.empty((out_c, rows * width), dtype=x.dtype)
    out[...] = b[:, None]
    for start in range(0, rows * width, columns):
        part = out[:, start:start + columns]
        for i in range(kh):
            for j in range(kw):
                begin = start + i * width + j
                part += taps[i, j] @ flat[:, begin:begin + part.shape[1]]
    return out.reshape(out_c, rows, width)[:, :, :width - kw + 1]


def conv_backward(dout: np.ndarray, cols: np.ndarray, x_shape, w: np.ndarray,
                  stride: int = 1, pad: int = 1, input_grad: bool = True):
    """(dx, dw, db); dx is None when ``input_grad`` is false (the first layer)."""
    n, c, h, wd = x_shape
    out_c, _, kh, kw = w.shape
    _, _, ho, wo = dout.shape
    dflat = dout.transpose(0, 2, 3, 1).reshape(-1, out_c)
    dw = (dflat.T @ cols).reshape(w.shape)
    db = dflat.sum(axis=0)
    if not input_grad:
        return None, dw, db
    if stride == 1 and pad <= kh - 1 and kh == kw:
        # The input gradient is a convolution of the output gradient with the
        # kernel flipped in space and transposed in channels.
        flipped = w[:, :, ::-1, ::-1].transpose(1, 0, 2, 3)
        dx, _ = conv_forward(dout, flipped, np.zeros(c), 1, kh - 1 - pad)
        return dx, dw, db
    dcols = (dflat @ w.reshape(out_c, -1)).reshape(n, ho, wo, c, kh, kw)
    dxp = np.zeros((n, c, h + 2 * pad, wd + 2 * pad))
    for i in range(kh):
        for j in range(kw):
            dxp[:, :, i:i + stride * ho:stride, j:j + stride * wo:stride] += \
                dcols[:, :, :, :, i, j].transpose(0, 3, 1, 2)
    dx = dxp[:, :, pad:pad + h, pad:pad + wd] if pad else dxp
    return dx, dw, db


def pool_output_side(side: int, kernel: int, stride: int) -> int:
    out = -(-(side - kernel) // stride) + 1
    if (out - 1) * stride >= side:
        out -= 1
    return max(out, 1)


def pool_forward(x: np.ndarray, kernel: int = 2, stride: int = 2):
    if kernel != stride:
        raise ValueError("pooling needs stride equal to kernel")
    n, c, h, w = x.shape
    ho, wo = pool_output_side(h, kernel, stride), pool_output_side(w, kernel, stride)
    hp, wp = ho * kernel, wo * kernel
    xp = x
    if hp != h or wp != w:
        xp = np.full((n, c, max(hp, h), max(wp, w)), -np.inf)
        xp[:, :, :h, :w] = x
        xp = xp[:, :, :hp, :wp]
    win = xp.reshape(n, c, ho, kernel, wo, kernel).transpose(0, 1, 2, 4, 3, 5)
    win = win.reshape(n, c, ho, wo, kernel * kernel)
    arg = np.argmax(win, axis=4)
    out = np.take_along_axis(win, arg[..., None], axis=4)[..., 0]
    return out, arg


def pool_maxima(x: np.ndarray, kernel: int, stride: int) -> np.ndarray:
    """The output of ``pool_forward`` for one (C, H, W) image, in its own precision."""
    c, h, w = x.shape
    ho, wo = pool_output_side(h, kernel, stride), pool_output_side(w, kernel, stride)
    padded = np.full((c, (ho - 1) * stride + kernel, (wo - 1) * stride + kernel), -np.inf, dtype=x.dtype)
    h, w = min(h, padded.shape[1]), min(w, padded.shape[2])
    padded[:, :h, :w] = x[:, :h, :w]
    places = [padded[:, i:i + stride * ho:stride, j:j + stride * wo:stride] for i in range(kernel) for j in range(kernel)]
    return np.maximum.reduce(places)


def pool_backward(dout: np.ndarray, arg: np.ndarray, x_shape, kernel: int = 2):
    n, c, h, w = x_shape
    _, _, ho, wo = dout.shape
    dwin = np.zeros((n, c, ho, wo, kernel * kernel))
    np.put_along_axis(dwin, arg[..., None], dout[..., None], axis=4)
    dxp = dwin.reshape(n, c, ho, wo, kernel, kernel).transpose(0, 1, 2, 4, 3, 5)
    dxp = dxp.reshape(n, c, ho * kernel, wo * kernel)
    dx = np.zeros((n, c, h, w))
    hh, ww = min(h, ho * kernel), min(w, wo * kernel)
    dx[:, :, :hh, :ww] = dxp[:, :, :hh, :ww]
    return dx


def linear_forward(x: np.ndarray, w: np.ndarray, b: np.ndarray) -> np.ndarray:
    return x @ w.T + b


def linear_backward(dout: np.ndarray, x: np.ndarray, w: np.ndarray):
    return dout @ w, dout.T @ x, dout.sum(axis=0)


def log_softmax(x: np.ndarray) -> np.ndarray:
    shifted = x - x.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def log_softmax_backward(dout: np.ndarray, logp: np.ndarray) -> np.ndarray:
    return dout - np.exp(logp) * dout.sum(axis=1, keepdims=True)
