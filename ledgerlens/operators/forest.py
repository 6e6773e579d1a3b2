"""Isolation forest (Liu et al., 2008) fitted and applied with Spark.

* Sampling: tree ``t`` takes the ``psi`` training rows with the smallest
  seeded hash ``u(seed, t, id)`` among rows with ``u`` below a threshold of
  about ``3 psi / n``; no row set larger than ``trees x 3 psi`` is formed.
* Growing: one ``applyInPandas`` group per tree (``psi`` rows each).
* Model: node arrays (a few hundred nodes per tree) gathered on the driver,
  stored as Parquet and shipped to tasks with the scoring closure.
* Scoring and Tree SHAP: ``mapInPandas`` over feature rows, vectorised per
  Arrow batch.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions import trees as kernels
from ledgerlens.session import spread

NODE_SCHEMA = T.StructType(
    [
        T.StructField("tree", T.IntegerType()),
        T.StructField("node", T.IntegerType()),
        T.StructField("feature", T.IntegerType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("left", T.IntegerType()),
        T.StructField("right", T.IntegerType()),
        T.StructField("size", T.DoubleType()),
        T.StructField("value", T.DoubleType()),
    ]
)


def hash_uniform(seed: int, *cols) -> "F.Column":
    """Seeded uniform in [0, 1) from 52 bits of xxhash64 of the given columns."""
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return (h.bitwiseAND(F.lit((1 << 52) - 1)).cast("double")) / F.lit(float(1 << 52))


@dataclass(frozen=True)
class IsolationForestModel:
    """Node arrays of a fitted forest, shape ``(trees, max_nodes)``."""

    features: tuple
    psi: int
    max_depth: int
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    size: np.ndarray
    value: np.ndarray

    @property
    def n_trees(self) -> int:
        return int(self.feature.shape[0])

    def path_length(self, X: np.ndarray) -> np.ndarray:
        return kernels.path_lengths(X, self.feature, self.threshold, self.left, self.right, self.value, self.max_depth)

    def raw_score(self, X: np.ndarray) -> np.ndarray:
        """``s = 2^(-mean h / c(psi))`` in (0, 1]; higher is more anomalous."""
        c = float(kernels.average_path_length([self.psi])[0]) or 1.0
        return np.power(2.0, -self.path_length(X) / c)

    def shap(self, X: np.ndarray) -> np.ndarray:
        """Mean over trees of Tree SHAP attributions of path length."""
        phi = np.zeros((X.shape[0], len(self.features)))
        for t in range(self.n_trees):
            phi += kernels.tree_shap(
                X, self.feature[t], self.threshold[t], self.left[t], self.right[t], self.size[t], self.value[t]
            )
        return phi / self.n_trees

    def expected_path_length(self) -> float:
        return kernels.expected_value(self.feature, self.size, self.value)

    def nodes_frame(self) -> pd.DataFrame:
        rows = []
        for t in range(self.n_trees):
            valid = self.size[t] > 0
            for n in np.flatnonzero(valid):
                rows.append((t, int(n), int(self.feature[t, n]), float(self.threshold[t, n]), int(self.left[t, n]),
                             int(self.right[t, n]), float(self.size[t, n]), float(self.value[t, n])))
        return pd.DataFrame(rows, columns=[f.name for f in NODE_SCHEMA.fields])

    @classmethod
    def from_nodes(cls, nodes: pd.DataFrame, features: Sequence[str], psi: int, max_depth: int) -> "IsolationForestModel":
        n_trees = int(nodes["tree"].max()) + 1
        width = int(nodes["node"].max()) + 1
        feature = np.full((n_trees, width), -1, dtype=np.int32)
        left = np.zeros((n_trees, width), dtype=np.int32)
        right = np.zeros((n_trees, width), dtype=np.int32)
        threshold = np.zeros((n_trees, width))
        size = np.zeros((n_trees, width))
        value = np.zeros((n_trees, width))
        t, n = nodes["tree"].to_numpy(), nodes["node"].to_numpy()
        feature[t, n] = nodes["feature"].to_numpy()
        threshold[t, n] = nodes["threshold"].to_numpy()
        left[t, n] = nodes["left"].to_numpy()
        right[t, n] = nodes["right"].to_numpy()
        size[t, n] = nodes["size"].to_numpy()
        value[t, n] = nodes["value"].to_numpy()
        return cls(tuple(features), int(psi), int(max_depth), feature, threshold, left, right, size, value)


def tree_samples(train: DataFrame, features: Sequence[str], n_trees: int, psi: int, n_train: int,
                 seed: int, key: str = "record_id") -> DataFrame:
    """Per tree, the ``psi`` training rows with the smallest seeded hash.

    A row is copied only for the trees whose sample it may belong to.
    """
    theta = min(1.0, 3.0 * psi / max(n_train, 1)) if n_train > 3 * psi else 1.0
    trees = F.filter(F.sequence(F.lit(0), F.lit(n_trees - 1)), lambda t: hash_uniform(seed, t, key) < F.lit(theta))
    cand = train.select(key, *features, F.explode(trees).alias("tree")).withColumn("_u", hash_uniform(seed, "tree", key))
    w = Window.partitionBy("tree").orderBy("_u", key)
    return cand.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= psi).drop("_r", "_u")


def fit_isolation_forest(train: DataFrame, features: Sequence[str], n_trees: int = 300, max_samples: int = 256,
                         seed: int = 42, key: str = "record_id") -> IsolationForestModel:
    """Fit the forest on ``train`` rows (``key`` plus feature columns)."""
    features = list(features)
    n_train = train.count()
    if n_train == 0:
        raise ValueError("isolation forest needs at least one training row")
    psi = min(max_samples, n_train)
    max_depth = int(math.ceil(math.log2(max(psi, 2))))
    samples = tree_samples(train, features, n_trees, psi, n_train, seed, key)

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        t = int(pdf["tree"].iloc[0])
        pdf = pdf.sort_values(key)
        X = pdf[features].to_numpy(dtype=float)
        rng = np.random.default_rng([seed, t])
        f, thr, l, r, size, value = kernels.grow_tree(X, rng, max_depth)
        return pd.DataFrame({
            "tree": t, "node": np.arange(len(f), dtype=np.int32), "feature": f, "threshold": thr,
            "left": l, "right": r, "size": size, "value": value,
        })

    nodes = samples.groupBy("tree").applyInPandas(grow, NODE_SCHEMA).toPandas()
    return IsolationForestModel.from_nodes(nodes, features, psi, max_depth)


def score_rows(df: DataFrame, model: IsolationForestModel, out: str = "_raw_score") -> DataFrame:
    """Append the forest's raw score ``s`` to every row of ``df``."""
    feats = list(model.features)
    schema = T.StructType(df.schema.fields + [T.StructField(out, T.DoubleType())])

    def apply(batches):
        for pdf in batches:
            X = pdf[feats].to_numpy(dtype=float)
            pdf[out] = model.raw_score(X) if len(pdf) else np.zeros(0)
            yield pdf

    return spread(df).mapInPandas(apply, schema)


def shap_rows(df: DataFrame, model: IsolationForestModel, keep: Sequence[str] = ("record_id",)) -> DataFrame:
    """Tree SHAP attributions of mean path length, one column per feature
    (named ``shap_<feature>``), plus the row's path length and the base value."""
    feats = list(model.features)
    keep = list(keep)
    fields = [df.schema[c] for c in keep] + [T.StructField(f"shap_{f}", T.DoubleType()) for f in feats] + [
        T.StructField("path_length", T.DoubleType()),
        T.StructField("expected_path_length", T.DoubleType()),
    ]
    schema = T.StructType(fields)
    base = model.expected_path_length()

    def apply(batches):
        for pdf in batches:
            X = pdf[feats].to_numpy(dtype=float)
            out = pdf[keep].copy()
            phi = model.shap(X) if len(pdf) else np.zeros((0, len(feats)))
            for i, f in enumerate(feats):
                out[f"shap_{f}"] = phi[:, i]
            out["path_length"] = model.path_length(X) if len(pdf) else np.zeros(0)
            out["expected_path_length"] = base
            yield out

    return df.select(*keep, *[c for c in feats if c not in keep]).mapInPandas(apply, schema)


def save_model(spark: SparkSession, model: IsolationForestModel, path: str) -> None:
    """Store the node table as Parquet (one small file)."""
    spark.createDataFrame(model.nodes_frame(), NODE_SCHEMA).coalesce(1).write.parquet(path)


def load_model(spark: SparkSession, path: str, features: Sequence[str], psi: int, max_depth: int) -> IsolationForestModel:
    return IsolationForestModel.from_nodes(spark.read.parquet(path).toPandas(), features, psi, max_depth)
