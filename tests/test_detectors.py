"""Detectors and their evaluation: exact neighbours against brute force,
agreement statistics against direct counts, and the injected set's shape."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from ledgerlens.operators import forest


def test_tree_samples_are_the_rows_with_the_least_hashes(spark):
    df = spark.range(5000).select(F.col("id").alias("record_id"), F.rand(1).alias("x"))
    got = forest.tree_samples(df, ["x"], n_trees=6, psi=40, n_train=5000, seed=5).groupBy("tree").agg(F.collect_set("record_id").alias("ids"))
    got = {r.tree: set(r.ids) for r in got.collect()}
    for tree in range(6):
        hashed = df.orderBy(forest.hash_uniform(5, F.lit(tree), "record_id"), "record_id").limit(40)
        assert got[tree] == {r.record_id for r in hashed.collect()}
