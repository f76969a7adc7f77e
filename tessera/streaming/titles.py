"""Label news titles as they stream in, with a stored vocabulary and model.

Each arriving row is cleaned and split into characters like the batch job,
encoded against the stored vocabulary (a stream-static join), and scored by
the stored bag-of-characters parameters in ``mapInPandas``.  Predictions are
appended to a Parquet table through Spark's file sink, whose commit log
makes each micro-batch land exactly once across restarts.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import training
from tessera.operators.joins import broadcast_if_small
from tessera.operators.textprep import PAD_ID, UNK_ID
from tessera.plans.text import SEQ_LEN, clean_titles
from tessera.sources.tables import read_stream


def scorer(model, vocab: dict, params: dict, spark: SparkSession, length: int = SEQ_LEN):
    """A ``mapInPandas`` function: tokens to ids (unknown 1, PAD 0) to the arg max and its probability.

    The vocabulary and the parameters are broadcast; both are bounded by
    the character set times the model width, not by the number of titles.
    """
    b = spark.sparkContext.broadcast((vocab, params))

    def run(frames):
        v, p = b.value
        for pdf in frames:
            if pdf.empty:
                continue
            ids = np.full((len(pdf), length), PAD_ID, dtype=np.int64)
            for r, text in enumerate(pdf["tokens"]):
                for c, tok in enumerate(text.split(" ")[:length]):
                    ids[r, c] = v.get(tok, UNK_ID)
            z = model.logits(p, {"ids": ids})
            z = z - z.max(axis=1, keepdims=True)
            e = np.exp(z)
            prob = e / e.sum(axis=1, keepdims=True)
            yield pd.DataFrame({"line_no": pdf["line_no"].to_numpy(), "_p": z.argmax(axis=1).astype(np.int32),
                                "probability": prob.max(axis=1)})
    return run


def run_title_stream(spark: SparkSession, base: str, dataset_dir: str, params_dir: str, model,
                     out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the titles through the stored model; return every prediction appended so far."""
    vocab = {r["token"]: int(r["id"]) for r in spark.read.parquet(os.path.join(dataset_dir, "vocab")).collect()}
    labels = spark.read.parquet(os.path.join(dataset_dir, "labels"))
    params = training.load_params(spark, params_dir, training.latest_epoch(spark, params_dir))
    accepted, _ = clean_titles(read_stream(spark, base, "news_titles", max_files_per_trigger))
    preds = accepted.select("line_no", "tokens").mapInPandas(
        scorer(model, vocab, params, spark), "line_no bigint, _p int, probability double")
    table = os.path.join(out, "predictions")
    query = (preds.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", os.path.join(out, "checkpoint"))
             .trigger(availableNow=True).start(table))
    query.awaitTermination()
    names = labels.select(F.col("id").alias("_p"), F.col("label").alias("predicted_label"))
    return (spark.read.parquet(table).join(broadcast_if_small(names), "_p", "left")
            .select("line_no", "predicted_label", "probability"))
