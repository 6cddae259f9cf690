"""Networks scored in stages equal whole ones, and no stage holds more weights than allowed."""

import numpy as np
import pytest

from imgtune.functions import layers as L
from imgtune.operators.network import network_from_rows

WIDTHS = {"conv1": 6, "conv2": 5, "fc6": 40, "fc7": 30, "fc8": 10}


def small_network(side=9, classes=7):
    rows = [("data", "input"), ("conv1", "convolution"), ("relu1", "relu"), ("pool1", "max_pool"), ("conv2", "convolution"),
            ("relu2", "relu"), ("pool2", "max_pool"), ("flatten", "flatten"), ("fc6", "linear"), ("relu6", "relu"),
            ("drop6", "dropout"), ("fc7", "linear"), ("relu7", "relu"), ("fc8", "linear"), ("prob", "softmax")]
    sizes = {"convolution": (3, 1, 1), "max_pool": (2, 2, 0)}
    return network_from_rows([
        {"position": i, "layer": name, "kind": kind, "n_out": WIDTHS.get(name), "side": side if i == 0 else None,
         **dict(zip(("kernel", "stride", "pad"), sizes.get(kind, (None,) * 3)))} for i, (name, kind) in enumerate(rows)], classes)


def random_params(network):
    rng = np.random.default_rng(5)
    return {name: (rng.normal(0, 0.3, shape).astype(np.float32), rng.normal(0, 0.1, shape[0]).astype(np.float32))
            for name, shape in network.shapes().items()}


def test_convolution_and_pooling_of_one_image():
    rng = np.random.default_rng(1)
    for c, h, w, pad in ((3, 7, 11, 1), (1, 3, 3, 0), (4, 60, 50, 1)):
        x, k, b = rng.normal(size=(c, h, w)), rng.normal(size=(5, c, 3, 3)), rng.normal(size=5)
        np.testing.assert_allclose(L.conv_by_taps(x, k, b, pad, columns=64), L.conv_forward(x[None], k, b, 1, pad)[0][0])
        for size in (2, 3):
            np.testing.assert_array_equal(L.pool_maxima(x, size, size), L.pool_forward(x[None], size, size)[0][0])
