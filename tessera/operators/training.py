"""Data-parallel training of small NumPy models with parameter averaging.

Each epoch broadcasts the current parameters, every partition runs
mini-batch Adam over its own rows (``mapInPandas`` on Arrow batches) and
emits its parameters in fixed-size chunks, and the chunks are averaged by a
grouped, row-weighted mean (Zinkevich et al. 2010).  Only the averaged
parameters, whose size is set by the model and not by the data, return to
the driver.  Inference is another ``mapInPandas`` with the parameters
broadcast.

A model is an object with ``init(rng) -> dict`` of arrays and
``loss_grad(params, batch) -> (loss, n_correct, grads)`` plus
``logits(params, batch)``; a batch is a dict of NumPy arrays built from
the input columns.  ``dtype`` may name the precision of training.  A model may
also update parameters in place, such as running statistics, and give no
gradient for them; they are averaged like the others.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import table_exists

CHUNK = 65536
# Chunk rows under this name carry the per-batch training log: chunk is the
# step (worker * 1e6 + batch), rows the batch size, loss and correct its metrics.
LOG_NAME = "__batch_log__"
# Rows scored at once.  A model's hidden layers take many times the memory of its inputs.
SCORE_ROWS = 256
# Rows that a task scores with a model that takes long for each row.
TASK_ROWS = 4096

CHUNK_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("chunk", T.LongType()),
    T.StructField("rows", T.LongType()),
    T.StructField("loss", T.DoubleType()),
    T.StructField("correct", T.LongType()),
    T.StructField("values", T.ArrayType(T.FloatType())),
])


def _batch(pdf: pd.DataFrame, columns: dict[str, str]) -> dict[str, np.ndarray]:
    out = {}
    for key, col in columns.items():
        v = pdf[col]
        if len(v) and isinstance(v.iloc[0], (list, np.ndarray)):
            out[key] = np.stack([np.asarray(x) for x in v])
        else:
            out[key] = v.to_numpy()
    return out


def _flatten(params: dict[str, np.ndarray]):
    for name in sorted(params):
        flat = params[name].astype(np.float32).ravel()
        for c, start in enumerate(range(0, max(len(flat), 1), CHUNK)):
            yield name, c, flat[start:start + CHUNK]


def local_epoch(model, columns: dict[str, str], lr: float, batch_size: int, seed: int, bparams):
    """The per-partition step: Adam over the partition's rows from the broadcast parameters."""
    def run(frames):
        params = {k: v.astype(getattr(model, "dtype", np.float64)) for k, v in bparams.value.items()}
        m = {k: np.zeros_like(v) for k, v in params.items()}
        s = {k: np.zeros_like(v) for k, v in params.items()}
        t, rows, loss_sum, correct = 0, 0, 0.0, 0
        log = []
        b1, b2, eps = 0.9, 0.999, 1e-8
        rng = np.random.default_rng(seed)
        for pdf in frames:
            if pdf.empty:
                continue
            pdf = pdf.iloc[rng.permutation(len(pdf))]
            for start in range(0, len(pdf), batch_size):
                batch = _batch(pdf.iloc[start:start + batch_size], columns)
                loss, ok, grads = model.loss_grad(params, batch)
                n = len(pdf.iloc[start:start + batch_size])
                rows, loss_sum, correct = rows + n, loss_sum + loss * n, correct + ok
                log.append((LOG_NAME, t, n, float(loss), int(ok), []))
                t += 1
                for k, g in grads.items():
                    # In place, as an embedding table takes longer to copy than a small batch to learn from.
                    m[k] *= b1
                    m[k] += (1 - b1) * g
                    s[k] *= b2
                    s[k] += np.multiply(g, (1 - b2) * g, out=g)
                    step = np.sqrt(s[k], out=g)
                    step *= 1 / math.sqrt(1 - b2 ** t)
                    step += eps
                    params[k] -= np.divide(m[k], step, out=step) * (lr / (1 - b1 ** t))
        if rows == 0:
            return
        out = [(name, c, rows, loss_sum / rows, correct, vals) for name, c, vals in _flatten(params)]
        from pyspark import TaskContext
        worker = TaskContext.get().partitionId() if TaskContext.get() else 0
        out += [(name, worker * 1_000_000 + step, n, loss, ok, vals) for name, step, n, loss, ok, vals in log]
        yield pd.DataFrame(out, columns=[f.name for f in CHUNK_SCHEMA.fields])
    return run


def average_chunks(chunks: DataFrame, shapes: dict[str, tuple]) -> tuple[dict[str, np.ndarray], float, float]:
    """Row-weighted mean of every parameter chunk; also the epoch's mean loss and accuracy."""
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    chunks = chunks.filter(F.col("name") != LOG_NAME)
    weighted = chunks.withColumn("_v", array_to_vector("values")).withColumn("_w", F.col("rows").cast("double"))
    avg = (weighted.groupBy("name", "chunk")
           .agg(Summarizer.mean(F.col("_v"), F.col("_w")).alias("_m"))
           .select("name", "chunk", vector_to_array("_m", "float32").alias("values")))
    per_part = chunks.filter(F.col("chunk") == 0).groupBy("name").agg(
        F.sum("rows").alias("rows"), F.sum(F.col("loss") * F.col("rows")).alias("loss"),
        F.sum("correct").alias("correct")).limit(1).collect()
    pieces: dict[str, list] = {}
    for r in avg.collect():
        pieces.setdefault(r["name"], []).append((r["chunk"], np.asarray(r["values"], dtype=np.float32)))
    params = {}
    for name, shape in shapes.items():
        flat = np.concatenate([v for _, v in sorted(pieces[name], key=lambda x: x[0])])
        params[name] = flat[: int(np.prod(shape))].reshape(shape).astype(np.float64)
    r = per_part[0]
    return params, float(r["loss"]) / r["rows"], float(r["correct"]) / r["rows"]


def train(model, df: DataFrame, columns: dict[str, str], epochs: int, lr: float = 0.01,
          batch_size: int = 128, seed: int = 0, params: dict | None = None, start_epoch: int = 0,
          on_epoch=None, log_path: str | None = None) -> dict[str, np.ndarray]:
    """Train ``model`` on ``df`` for ``epochs`` passes; return the parameters.

    ``on_epoch(epoch, params, loss, accuracy)`` runs after every epoch (to
    save a checkpoint and metrics); ``params``/``start_epoch`` resume.  With
    ``log_path``, every mini-batch's size, loss and accuracy are written
    there as ``(epoch, step, rows, loss, accuracy)``, partitioned by epoch.
    """
    from tessera.session import cut_lineage
    spark = df.sparkSession
    if params is None:
        params = model.init(np.random.default_rng(seed))
    shapes = {k: v.shape for k, v in params.items()}
    data = df.select(*sorted(set(columns.values())))
    for epoch in range(start_epoch, epochs):
        b = spark.sparkContext.broadcast({k: v.astype(np.float64) for k, v in params.items()})
        chunks = cut_lineage(data.mapInPandas(local_epoch(model, columns, lr, batch_size, seed + epoch, b),
                                              CHUNK_SCHEMA))
        if log_path is not None:
            (chunks.filter(F.col("name") == LOG_NAME)
             .select(F.lit(epoch).alias("epoch"), F.col("chunk").cast("bigint").alias("step"), "rows", "loss",
                     (F.col("correct") / F.col("rows")).alias("accuracy"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("epoch")
             .parquet(log_path))
        params, loss, acc = average_chunks(chunks, shapes)
        b.unpersist()
        if on_epoch is not None:
            on_epoch(epoch, params, loss, acc)
    return params


def spread(df: DataFrame) -> DataFrame:
    """``df`` dealt over tasks by its number of rows.

    Spark makes tasks by bytes, and so gives very many short rows to a single one.
    """
    return df.repartition(df.count() // TASK_ROWS + 1)


def predict(model, df: DataFrame, columns: dict[str, str], params: dict[str, np.ndarray],
            keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``logits`` (array<double>) for every row."""
    spark = df.sparkSession
    b = spark.sparkContext.broadcast(params)
    schema = T.StructType([f for f in df.select(*keep).schema.fields]
                          + [T.StructField("logits", T.ArrayType(T.DoubleType()))])

    def run(frames):
        p = b.value
        for pdf in frames:
            for start in range(0, len(pdf), SCORE_ROWS):
                part = pdf.iloc[start:start + SCORE_ROWS]
                out = part[keep].copy()
                out["logits"] = list(model.logits(p, _batch(part, columns)).astype(np.float64))
                yield out
    return df.select(*sorted(set(keep) | set(columns.values()))).mapInPandas(run, schema)


def save_params(spark, params: dict[str, np.ndarray], path: str, epoch: int | None = None) -> None:
    """Write parameters as a table ``(name, shape, values)``."""
    rows = [(k, list(map(int, v.shape)), v.astype(np.float32).ravel().tolist()) for k, v in params.items()]
    df = spark.createDataFrame(rows, "name string, shape array<int>, values array<float>")
    if epoch is not None:
        df = df.withColumn("epoch", F.lit(epoch))
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)


def load_params(spark, path: str, epoch: int | None = None) -> dict[str, np.ndarray]:
    df = spark.read.parquet(path)
    if epoch is not None:
        df = df.filter(F.col("epoch") == epoch)
    return {r["name"]: np.asarray(r["values"], dtype=np.float64).reshape(r["shape"]) for r in df.collect()}


def latest_epoch(spark, path: str, epochs: int | None = None) -> int | None:
    """The largest saved epoch under ``path``, of the first ``epochs`` if given, or None when nothing is saved."""
    if not table_exists(spark, path):
        return None
    saved = spark.read.parquet(path).select("epoch")
    return (saved if epochs is None else saved.filter(F.col("epoch") < epochs)).agg(F.max("epoch")).first()[0]
