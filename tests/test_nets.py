"""The table-based error function against the exact one, the encoder's masking, and scoring in groups."""

import math

import numpy as np

from tessera.operators import nets, training


def test_erf_matches_the_exact_function():
    x = np.r_[np.linspace(-7, 7, 20_001), 0.0, 1e-12, 40.0, -40.0]
    assert np.abs(nets.erf(x) - [math.erf(v) for v in x]).max() < 1e-11


def test_encoder_ignores_masked_positions():
    encoder = nets.TransformerEncoder(9, hidden=8, layers=2, heads=2, ff=12, length=5)
    params = encoder.init(np.random.default_rng(0), std=0.5)
    ids, mask, segments = np.array([[1, 4, 5, 0, 0]]), np.array([[1, 1, 1, 0, 0]]), np.zeros((1, 5), int)
    _, pooled = encoder.encode(params, ids, mask, segments)
    _, other = encoder.encode(params, np.array([[1, 4, 5, 7, 8]]), mask, segments)
    _, changed = encoder.encode(params, np.array([[1, 4, 6, 0, 0]]), mask, segments)
    assert np.allclose(pooled, other)
    assert not np.allclose(pooled, changed)


def test_rows_are_scored_in_small_groups(spark):
    class GroupSize:
        def logits(self, params, batch):
            return np.full((len(batch["x"]), 1), len(batch["x"]))

    rows = spark.range(3000).selectExpr("id", "array(double(id)) AS x").coalesce(1)
    found = training.predict(GroupSize(), rows, {"x": "x"}, {}, ["id"]).collect()
    assert sorted(r["id"] for r in found) == list(range(3000))
    assert max(r["logits"][0] for r in found) <= training.SCORE_ROWS


def test_short_encoder_pass_gives_the_same_pooled_values():
    encoder = nets.TransformerEncoder(9, hidden=8, layers=2, heads=2, ff=12, length=5)
    params = encoder.init(np.random.default_rng(0), std=0.5)
    inputs = np.array([[1, 4, 5, 0, 0], [2, 3, 8, 7, 1]]), np.array([[1, 1, 1, 0, 0], [1] * 5]), np.zeros((2, 5), int)
    _, pooled = encoder.encode(params, *inputs)
    first, short = encoder.encode(params, *inputs, first_only=True)
    assert first.shape == (2, 1, 8) and np.allclose(short, pooled)
    _, single = encoder.encode({k: v.astype(np.float32) for k, v in params.items()}, *inputs, first_only=True)
    assert single.dtype == np.float32 and np.allclose(single, pooled, atol=1e-5)


def test_short_rows_are_dealt_over_tasks(spark):
    rows = training.spread(spark.range(20_000).coalesce(1))
    assert rows.rdd.getNumPartitions() == 5 and rows.distinct().count() == 20_000


def test_textcnn_gradients():
    model = nets.TextCNN(7, 3, dim=4, widths=(2, 3), filters=5)
    params = model.init(np.random.default_rng(0))
    batch = {"ids": np.array([[1, 2, 2, 4], [5, 6, 0, 0]]), "y": np.array([2, 0])}
    _, _, grads = model.loss_grad({k: v.astype(np.float32) for k, v in params.items()}, batch)
    for name, grad in grads.items():
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        loss = []
        for step in (1e-6, -1e-6):
            moved = params[name].copy()
            moved[at] += step
            loss.append(model.loss_grad(params | {name: moved}, batch)[0])
        assert grad.dtype == np.float32 and np.isclose(grad[at], (loss[0] - loss[1]) / 2e-6, rtol=1e-3)
