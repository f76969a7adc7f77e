"""tessera: DataFrame-in, DataFrame-out learning and evaluation jobs on Spark.

Areas: conversion-rate prediction over click logs, rating prediction and
neighbours, n-gram language models, short-text preparation and
classification, and small dense models.  Every job is a lazy Spark plan;
models are tables.
"""

import sys

from pyspark import cloudpickle

# Functions of this package that run inside Spark tasks (pandas UDFs) are
# pickled with their code, so executors need no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["session"]
