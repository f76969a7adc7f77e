from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import nets


def _grad_check(model, batch, names, eps=1e-6):
    rng = np.random.default_rng(1)
    p = model.init(rng)
    _, _, g = model.loss_grad(p, batch)
    for name in names:
        idx = tuple(rng.integers(0, s) for s in p[name].shape)
        old = p[name][idx]
        p[name][idx] = old + eps
        up, _, _ = model.loss_grad(p, batch)
        p[name][idx] = old - eps
        down, _, _ = model.loss_grad(p, batch)
        p[name][idx] = old
        assert g[name][idx] == pytest.approx((up - down) / (2 * eps), rel=1e-4, abs=1e-7), name


def test_char_bag_gradients():
    batch = {"ids": np.array([[3, 4, 0], [4, 4, 5]]), "y": np.array([1, 0])}
    _grad_check(nets.CharBag(6, 3, 4), batch, ["emb", "w", "b"])


def test_mlp_gradients():
    rng = np.random.default_rng(0)
    batch = {"x": rng.normal(size=(5, 6)), "y": np.array([0, 1, 2, 1, 0])}
    _grad_check(nets.MLP((6, 5, 4, 3)), batch, ["w0", "b0", "w1", "w2", "b2"])


def test_textcnn_gradients():
    batch = {"ids": np.array([[1, 2, 3, 4, 0], [2, 2, 4, 1, 1]]), "y": np.array([1, 0])}
    _grad_check(nets.TextCNN(5, 2, dim=3, widths=(2, 3), filters=4), batch, ["emb", "conv2", "conv3", "bias3", "out_w"])


def _beats_majority(rows, label):
    acc = np.mean([r[label] == r["predicted"] for r in rows])
    majority = Counter(r[label] for r in rows).most_common(1)[0][1] / len(rows)
    return acc > majority
