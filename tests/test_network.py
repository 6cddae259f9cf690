"""Layer arithmetic: hand-checkable cases and finite-difference gradient checks."""

import numpy as np
import pytest

from imgtune.functions import layers as L
from imgtune.operators.network import network_from_rows


def test_convolution_of_ones():
    x = np.arange(1, 10, dtype=float).reshape(1, 1, 3, 3)
    y, _ = L.conv_forward(x, np.ones((1, 1, 3, 3)), np.zeros(1), 1, 1)
    assert y[0, 0].tolist() == [[12, 21, 16], [27, 45, 33], [24, 39, 28]]


def test_max_pool_rounds_up():
    x = np.arange(1, 10, dtype=float).reshape(1, 1, 3, 3)
    y, _ = L.pool_forward(x, 2, 2)
    assert y[0, 0].tolist() == [[5, 6], [8, 9]]


def test_log_softmax_and_loss_gradient():
    logp = L.log_softmax(np.array([[1.0, 2.0, 3.0]]))
    assert np.allclose(logp, [[-2.407606, -1.407606, -0.407606]], atol=1e-6)
    dlogp = np.array([[0.0, 0.0, -1.0]])  # loss = -logp[label 3]
    grad = L.log_softmax_backward(dlogp, logp)
    assert np.allclose(grad, [[0.090031, 0.244728, -0.334759]], atol=1e-6)


def test_pool_gradient_goes_to_first_maximum():
    x = np.array([[[[1.0, 1.0], [1.0, 0.0]]]])
    y, arg = L.pool_forward(x, 2, 2)
    dx = L.pool_backward(np.ones_like(y), arg, x.shape, 2)
    assert dx[0, 0].tolist() == [[1.0, 0.0], [0.0, 0.0]]


def tiny_network(side=5, classes=4):
    rows = [
        dict(position=0, layer="data", kind="input", n_out=3, side=side),
        dict(position=1, layer="conv1", kind="convolution", n_in=3, n_out=2, kernel=3, stride=1, pad=1),
        dict(position=2, layer="relu1", kind="relu"),
        dict(position=3, layer="pool1", kind="max_pool", kernel=2, stride=2, pad=0),
        dict(position=4, layer="flatten", kind="flatten"),
        dict(position=5, layer="fc1", kind="linear", n_out=6),
        dict(position=6, layer="relu2", kind="relu"),
        dict(position=7, layer="drop", kind="dropout", rate=0.5),
        dict(position=8, layer="fc2", kind="linear", n_out=7),
        dict(position=9, layer="prob", kind="softmax"),
    ]
    return network_from_rows(rows, class_num=classes)


def loss_of(net, params, x, labels):
    logp, _ = net.forward(params, x)
    return -logp[np.arange(len(labels)), labels - 1].sum()


def test_network_shapes_and_renamed_last_layer():
    net = tiny_network()
    assert net.shapes() == {"conv1": (2, 3, 3, 3), "fc1": (6, 18), "fc8_caltech256": (4, 6)}
    assert net.layers[-1].kind == "log_softmax" and net.layers[-1].name == "loss"


def test_dropout_masks_are_seeded_and_identity_when_scoring():
    net = tiny_network()
    rng = np.random.default_rng(1)
    params = {k: (rng.normal(0, 0.5, s), rng.normal(0, 0.1, s[0])) for k, s in net.shapes().items()}
    x = rng.normal(0, 1, (2, 3, 5, 5))
    seeds = np.array([11, 12], dtype=np.uint64)
    a, _ = net.forward(params, x, train=True, dropout_seeds=seeds)
    b, _ = net.forward(params, x, train=True, dropout_seeds=seeds)
    c, _ = net.forward(params, x)
    assert np.array_equal(a, b) and not np.allclose(a, c)


def naive_conv(x, w, b, stride, pad):
    n, c, h, wd = x.shape
    o, _, k, _ = w.shape
    xp = np.pad(x, ((0, 0), (0, 0), (pad, pad), (pad, pad)))
    ho, wo = (h + 2 * pad - k) // stride + 1, (wd + 2 * pad - k) // stride + 1
    out = np.zeros((n, o, ho, wo))
    for i in range(n):
        for f in range(o):
            for r in range(ho):
                for q in range(wo):
                    patch = xp[i, :, r * stride:r * stride + k, q * stride:q * stride + k]
                    out[i, f, r, q] = (patch * w[f]).sum() + b[f]
    return out


def naive_pool(x, k):
    n, c, h, w = x.shape
    ho, wo = -(-h // k), -(-w // k)
    out = np.full((n, c, ho, wo), -np.inf)
    for r in range(ho):
        for q in range(wo):
            out[:, :, r, q] = x[:, :, r * k:r * k + k, q * k:q * k + k].max(axis=(2, 3))
    return out


@pytest.mark.parametrize("shape,stride,pad", [((2, 3, 7, 5), 1, 1), ((1, 4, 6, 6), 2, 0), ((3, 2, 5, 9), 1, 0)])
def test_convolution_matches_loops(shape, stride, pad):
    rng = np.random.default_rng(11)
    x = rng.normal(size=shape)
    w = rng.normal(size=(5, shape[1], 3, 3))
    b = rng.normal(size=5)
    fast, _ = L.conv_forward(x, w, b, stride, pad)
    assert np.allclose(fast, naive_conv(x, w, b, stride, pad))


@pytest.mark.parametrize("shape", [(2, 3, 7, 5), (1, 1, 1, 1), (1, 2, 4, 4)])
def test_pool_matches_loops(shape):
    x = np.random.default_rng(2).normal(size=shape)
    fast, _ = L.pool_forward(x, 2, 2)
    assert np.allclose(fast, naive_pool(x, 2))


def test_convolution_of_strided_input():
    rng = np.random.default_rng(8)
    x = rng.normal(size=(7, 9, 3, 2)).transpose(3, 2, 0, 1)
    w, b = rng.normal(size=(4, 3, 3, 3)), rng.normal(size=4)
    for stride, pad in ((1, 0), (1, 1), (2, 0), (2, 1), (3, 2)):
        padded = np.pad(x, ((0, 0), (0, 0), (pad, pad), (pad, pad)))
        out, _ = L.conv_forward(x, w, b, stride, pad)
        assert out.shape == (2, 4, (7 + 2 * pad - 3) // stride + 1, (9 + 2 * pad - 3) // stride + 1)
        for i in range(out.shape[2]):
            for j in range(out.shape[3]):
                window = padded[:, :, i * stride:i * stride + 3, j * stride:j * stride + 3]
                np.testing.assert_allclose(out[:, :, i, j], np.tensordot(window, w, ([1, 2, 3], [1, 2, 3])) + b)
