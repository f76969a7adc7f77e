"""NumPy models for the data-parallel trainer: forward passes and gradients.

Each model keeps its parameters in a dict of arrays.  Batches arrive as
NumPy arrays from Arrow, so the arithmetic is vectorized per batch.
"""

from __future__ import annotations

import math

import numpy as np


def _softmax_ce(logits: np.ndarray, y: np.ndarray):
    z = logits - logits.max(axis=1, keepdims=True)
    e = np.exp(z)
    p = e / e.sum(axis=1, keepdims=True)
    n = len(y)
    loss = float((np.log(e.sum(axis=1)) - z[np.arange(n), y]).mean())
    d = p.copy()
    d[np.arange(n), y] -= 1.0
    return loss, int((logits.argmax(axis=1) == y).sum()), d / n


def _add_rows(like, ids, values):
    """A zero array like ``like`` plus ``values`` summed into rows ``ids``."""
    ids, values = ids.ravel(), values.reshape(-1, values.shape[-1])
    order = np.argsort(ids, kind="stable")
    starts = np.flatnonzero(np.r_[True, np.diff(ids[order]) > 0])
    out = np.zeros_like(like)
    out[ids[order[starts]]] = np.add.reduceat(values[order], starts, axis=0)
    return out


class CharBag:
    """Mean of the id embeddings over all positions (PAD included), then a linear softmax."""

    def __init__(self, vocab: int, labels: int, dim: int = 100):
        self.vocab, self.labels, self.dim = vocab, labels, dim

    def init(self, rng):
        return {"emb": rng.uniform(-1, 1, (self.vocab, self.dim)),
                "w": rng.normal(0, 1 / math.sqrt(self.dim), (self.dim, self.labels)),
                "b": np.zeros(self.labels)}

    def _hidden(self, p, ids):
        return p["emb"][ids].mean(axis=1)

    def logits(self, p, batch):
        ids = batch["ids"].astype(np.int64)
        return self._hidden(p, ids) @ p["w"] + p["b"]

    def loss_grad(self, p, batch):
        ids, y = batch["ids"].astype(np.int64), batch["y"].astype(np.int64)
        h = self._hidden(p, ids)
        loss, ok, d = _softmax_ce(h @ p["w"] + p["b"], y)
        dh = d @ p["w"].T
        demb = np.zeros_like(p["emb"])
        np.add.at(demb, ids, np.repeat(dh[:, None, :] / ids.shape[1], ids.shape[1], axis=1))
        return loss, ok, {"emb": demb, "w": h.T @ d, "b": d.sum(axis=0)}


class MLP:
    """Dense ReLU layers then a softmax layer."""

    def __init__(self, sizes: tuple[int, ...]):
        self.sizes = sizes

    def init(self, rng):
        p = {}
        for i, (a, b) in enumerate(zip(self.sizes[:-1], self.sizes[1:])):
            p[f"w{i}"] = rng.normal(0, math.sqrt(2.0 / a), (a, b))
            p[f"b{i}"] = np.zeros(b)
        return p

    def _forward(self, p, x):
        acts = [x]
        n = len(self.sizes) - 1
        for i in range(n):
            z = acts[-1] @ p[f"w{i}"] + p[f"b{i}"]
            acts.append(np.maximum(z, 0) if i < n - 1 else z)
        return acts

    def logits(self, p, batch):
        return self._forward(p, batch["x"].astype(np.float64))[-1]

    def loss_grad(self, p, batch):
        x, y = batch["x"].astype(np.float64), batch["y"].astype(np.int64)
        acts = self._forward(p, x)
        loss, ok, d = _softmax_ce(acts[-1], y)
        grads = {}
        for i in reversed(range(len(self.sizes) - 1)):
            grads[f"w{i}"] = acts[i].T @ d
            grads[f"b{i}"] = d.sum(axis=0)
            if i > 0:
                d = (d @ p[f"w{i}"].T) * (acts[i] > 0)
        return loss, ok, grads


class TextCNN:
    """Id embeddings, valid convolutions of several widths, ReLU, max over
    positions, concatenation, then a softmax layer."""

    dtype = np.float32

    def __init__(self, vocab: int, labels: int, dim: int = 128, widths=(2, 3, 4), filters: int = 128):
        self.vocab, self.labels, self.dim, self.widths, self.filters = vocab, labels, dim, widths, filters

    def init(self, rng):
        p = {"emb": rng.uniform(-1, 1, (self.vocab, self.dim)),
             "out_w": rng.normal(0, 1 / math.sqrt(self.filters * len(self.widths)),
                                 (self.filters * len(self.widths), self.labels)),
             "out_b": np.zeros(self.labels)}
        for w in self.widths:
            p[f"conv{w}"] = rng.normal(0, math.sqrt(2.0 / (w * self.dim)), (w * self.dim, self.filters))
            p[f"bias{w}"] = np.zeros(self.filters)
        return p

    def _windows(self, x, w):
        t = x.shape[1] - w + 1
        return np.concatenate([x[:, k:k + t, :] for k in range(w)], axis=2)

    def features(self, p, ids):
        x = p["emb"][ids]
        feats, cache = [], []
        for w in self.widths:
            win = self._windows(x, w)
            z = np.maximum(win @ p[f"conv{w}"] + p[f"bias{w}"], 0)
            arg = z.argmax(axis=1)
            feats.append(np.take_along_axis(z, arg[:, None, :], axis=1)[:, 0, :])
            cache.append((win, z, arg))
        return np.concatenate(feats, axis=1), cache

    def logits(self, p, batch):
        f, _ = self.features(p, batch["ids"].astype(np.int64))
        return f @ p["out_w"] + p["out_b"]

    def loss_grad(self, p, batch):
        ids, y = batch["ids"].astype(np.int64), batch["y"].astype(np.int64)
        f, cache = self.features(p, ids)
        loss, ok, d = _softmax_ce(f @ p["out_w"] + p["out_b"], y)
        grads = {"out_w": f.T @ d, "out_b": d.sum(axis=0)}
        df = d @ p["out_w"].T
        dx = np.zeros(ids.shape + (self.dim,), f.dtype)
        b = np.arange(len(ids))[:, None]
        for j, (w, (win, z, arg)) in enumerate(zip(self.widths, cache)):
            dpool = df[:, j * self.filters:(j + 1) * self.filters]
            dz = np.zeros_like(z)
            fidx = np.arange(self.filters)[None, :]
            dz[b, arg, fidx] = dpool * (z[b, arg, fidx] > 0)
            grads[f"conv{w}"] = win.reshape(-1, win.shape[2]).T @ dz.reshape(-1, self.filters)
            grads[f"bias{w}"] = dz.sum(axis=(0, 1))
            dwin = dz @ p[f"conv{w}"].T
            t = z.shape[1]
            for k in range(w):
                dx[:, k:k + t, :] += dwin[:, :, k * self.dim:(k + 1) * self.dim]
        grads["emb"] = _add_rows(p["emb"], ids, dx)
        return loss, ok, grads


class SoftmaxHead:
    """A softmax layer over fixed feature vectors."""

    def __init__(self, dim: int, labels: int):
        self.dim, self.labels = dim, labels

    def init(self, rng):
        return {"w": np.zeros((self.dim, self.labels)), "b": np.zeros(self.labels)}

    def logits(self, p, batch):
        return batch["x"].astype(np.float64) @ p["w"] + p["b"]

    def loss_grad(self, p, batch):
        x, y = batch["x"].astype(np.float64), batch["y"].astype(np.int64)
        loss, ok, d = _softmax_ce(x @ p["w"] + p["b"], y)
        return loss, ok, {"w": x.T @ d, "b": d.sum(axis=0)}


class SigmoidHeads:
    """One independent logistic unit per label over fixed feature vectors."""

    def __init__(self, dim: int, labels: int):
        self.dim, self.labels = dim, labels

    def init(self, rng):
        return {"w": np.zeros((self.dim, self.labels)), "b": np.zeros(self.labels)}

    def logits(self, p, batch):
        return batch["x"].astype(np.float64) @ p["w"] + p["b"]

    def loss_grad(self, p, batch):
        x, y = batch["x"].astype(np.float64), batch["y"].astype(np.float64)
        z = x @ p["w"] + p["b"]
        prob = 1 / (1 + np.exp(-z))
        n = len(x)
        loss = float(-(y * np.log(np.maximum(prob, 1e-12)) + (1 - y) * np.log(np.maximum(1 - prob, 1e-12))).mean())
        d = (prob - y) / n
        ok = int(((prob > 0.5) == (y > 0.5)).all(axis=1).sum())
        return loss, ok, {"w": x.T @ d, "b": d.sum(axis=0)}


# ------------------------------------------------------------- transformer

def _layer_norm(x, g, b, eps=1e-12):
    mu = x.mean(axis=-1, keepdims=True)
    var = ((x - mu) ** 2).mean(axis=-1, keepdims=True)
    return (x - mu) / np.sqrt(var + eps) * g + b


_ERF_STEP = 1 / 512
_ERF_GRID = np.array([math.erf(i * _ERF_STEP) for i in range(6 * 512 + 2)])


def erf(x):
    """The error function by cubic Hermite interpolation of a table, within 1e-11.

    For 32-bit numbers it is the shorter formula 7.1.26 of Abramowitz and Stegun, which is as exact as they are.
    """
    if x.dtype == np.float32:
        size = np.abs(x)
        t = 1 / (1 + 0.3275911 * size)
        y = t * (0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (-1.453152027 + t * 1.061405429))))
        return np.copysign(1 - y * np.exp(-size * size), x)
    size = np.minimum(np.abs(x), 6.0)
    at = (size / _ERF_STEP).astype(np.int64)
    left = at * _ERF_STEP
    t = (size - left) / _ERF_STEP
    slope = 2 / math.sqrt(math.pi) * _ERF_STEP
    rise, rise_next = slope * np.exp(-left**2), slope * np.exp(-(left + _ERF_STEP) ** 2)
    y, step = _ERF_GRID[at], _ERF_GRID[at + 1] - _ERF_GRID[at]
    return np.sign(x) * (y + t * (rise + t * (3 * step - 2 * rise - rise_next + t * (rise + rise_next - 2 * step))))


def gelu(x):
    """GELU, x * Phi(x), with the error function."""
    return 0.5 * x * (1.0 + erf(x / math.sqrt(2.0)))


ACTIVATIONS = {"gelu": gelu, "relu": lambda x: np.maximum(x, 0), "tanh": np.tanh, "linear": lambda x: x}


class TransformerEncoder:
    """Encoder forward pass: word, segment and learned position embeddings
    with layer norm; per layer multi-head self-attention scaled by
    1/sqrt(head size) with -10000 added at masked keys, a projection with
    residual and layer norm, and a feed-forward block with residual and
    layer norm; the pooler is a dense tanh on the first position."""

    def __init__(self, vocab: int, hidden: int = 128, layers: int = 2, heads: int = 4, ff: int = 256,
                 length: int = 20, segments: int = 2, activation: str = "gelu"):
        self.vocab, self.hidden, self.layers, self.heads, self.ff = vocab, hidden, layers, heads, ff
        self.length, self.segments, self.act = length, segments, ACTIVATIONS[activation]

    def init(self, rng, std: float = 0.02):
        h, f = self.hidden, self.ff
        p = {"word": rng.normal(0, std, (self.vocab, h)), "seg": rng.normal(0, std, (self.segments, h)),
             "pos": rng.normal(0, std, (self.length, h)), "emb_g": np.ones(h), "emb_b": np.zeros(h),
             "pool_w": rng.normal(0, std, (h, h)), "pool_b": np.zeros(h)}
        for i in range(self.layers):
            for name in ("q", "k", "v", "o"):
                p[f"l{i}_{name}_w"] = rng.normal(0, std, (h, h))
                p[f"l{i}_{name}_b"] = np.zeros(h)
            p[f"l{i}_ln1_g"], p[f"l{i}_ln1_b"] = np.ones(h), np.zeros(h)
            p[f"l{i}_ff1_w"], p[f"l{i}_ff1_b"] = rng.normal(0, std, (h, f)), np.zeros(f)
            p[f"l{i}_ff2_w"], p[f"l{i}_ff2_b"] = rng.normal(0, std, (f, h)), np.zeros(h)
            p[f"l{i}_ln2_g"], p[f"l{i}_ln2_b"] = np.ones(h), np.zeros(h)
        return p

    def encode(self, p, ids, mask, segments, first_only=False):
        """Sequence output (B, T, H) and pooled output (B, H).

        With ``first_only``, the last layer works out the first position only, all that the pooler needs.
        """
        ids = ids.astype(np.int64)
        b, t = ids.shape
        x = p["word"][ids] + p["seg"][segments.astype(np.int64) % self.segments] + p["pos"][:t]
        x = _layer_norm(x, p["emb_g"], p["emb_b"])
        nh, hs = self.heads, self.hidden // self.heads
        add = (1 - mask.astype(x.dtype))[:, None, None, :] * -10000.0
        for i in range(self.layers):
            def proj(x, name):
                y = x @ p[f"l{i}_{name}_w"] + p[f"l{i}_{name}_b"]
                return y.reshape(b, -1, nh, hs).transpose(0, 2, 1, 3)
            k, v = proj(x, "k"), proj(x, "v")
            if first_only and i == self.layers - 1:
                x = x[:, :1]
            q = proj(x, "q")
            s = q @ k.transpose(0, 1, 3, 2) / math.sqrt(hs) + add
            s = s - s.max(axis=-1, keepdims=True)
            a = np.exp(s)
            a = a / a.sum(axis=-1, keepdims=True)
            ctx = (a @ v).transpose(0, 2, 1, 3).reshape(b, -1, self.hidden)
            x = _layer_norm(ctx @ p[f"l{i}_o_w"] + p[f"l{i}_o_b"] + x, p[f"l{i}_ln1_g"], p[f"l{i}_ln1_b"])
            hmid = self.act(x @ p[f"l{i}_ff1_w"] + p[f"l{i}_ff1_b"])
            x = _layer_norm(hmid @ p[f"l{i}_ff2_w"] + p[f"l{i}_ff2_b"] + x, p[f"l{i}_ln2_g"], p[f"l{i}_ln2_b"])
        pooled = np.tanh(x[:, 0, :] @ p["pool_w"] + p["pool_b"])
        return x, pooled
