"""Significance tests and resampling over flags and scores.

Counts, rank sums and tie corrections are Spark aggregates; only the final
few numbers are turned into p-values, on the aggregated row.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.numeric import round_dp
from ledgerlens.functions.probability import log_hypergeom_sf, normal_sf, rint_dp, student_t_two_sided
from ledgerlens.functions.resampling import poisson_weights
from ledgerlens.operators.ordering import exact_quantiles, sequence_within
from ledgerlens.session import join_group_values, join_lookup, store_new

OVERLAP_SCHEMA = T.StructType(
    [
        T.StructField("n_population", T.LongType()),
        T.StructField("n_rule_flags", T.LongType()),
        T.StructField("n_ml_flags", T.LongType()),
        T.StructField("n_overlap", T.LongType()),
        T.StructField("expected_overlap", T.DoubleType()),
        T.StructField("observed_rate_pct", T.DoubleType()),
        T.StructField("chance_rate_pct", T.DoubleType()),
        T.StructField("log_p", T.DoubleType()),
        T.StructField("p_value", T.DoubleType()),
    ]
)


def overlap_counts(df: DataFrame, ml_flag: str, rule_sets: Mapping[str, Column]) -> DataFrame:
    """One aggregate: N, n and, per scenario, K and k."""
    ml = F.coalesce(F.col(ml_flag), F.lit(False))
    aggs = [F.count(F.lit(1)).alias("N"), F.count_if(ml).alias("n")]
    for name, rule in rule_sets.items():
        r = F.coalesce(rule, F.lit(False))
        aggs += [F.count_if(r).alias(f"K_{name}"), F.count_if(r & ml).alias(f"k_{name}")]
    return df.agg(*aggs)


def overlap_row(N: int, K: int, n: int, k: int) -> dict:
    """Hypergeometric overlap test of ``k`` shared flags."""
    log_p = log_hypergeom_sf(k, N, K, n) if N > 0 else float("nan")
    p = math.exp(log_p) if math.isfinite(log_p) else 0.0
    return {
        "n_population": N,
        "n_rule_flags": K,
        "n_ml_flags": n,
        "n_overlap": k,
        "expected_overlap": rint_dp(n * K / N, 1) if N else None,
        "observed_rate_pct": rint_dp(100.0 * k / n, 2) if n else None,
        "chance_rate_pct": rint_dp(100.0 * K / N, 2) if N else None,
        "log_p": log_p,
        "p_value": p if p > 0 else 1e-300,
    }


def overlap_test(df: DataFrame, ml_flag: str, rule_flag: str) -> DataFrame:
    """Whether rows flagged by ``ml_flag`` and ``rule_flag`` overlap beyond chance."""
    c = overlap_counts(df, ml_flag, {"r": F.col(rule_flag)}).first()
    row = overlap_row(c["N"], c["K_r"], c["n"], c["k_r"])
    return df.sparkSession.createDataFrame([row], OVERLAP_SCHEMA)


def overlap_by_rule_set(df: DataFrame, ml_flag: str, rule_sets: Mapping[str, Sequence[str]]) -> DataFrame:
    """The overlap test once per named set of rules (any rule of the set fires)."""
    exprs = {
        name: F.greatest(*[F.coalesce(F.col(c), F.lit(False)) for c in cols]) if len(cols) > 1
        else F.coalesce(F.col(cols[0]), F.lit(False))
        for name, cols in rule_sets.items()
    }
    keyed = {f"s{i}": e for i, e in enumerate(exprs.values())}
    c = overlap_counts(df, ml_flag, keyed).first()
    rows = []
    for i, name in enumerate(exprs):
        r = overlap_row(c["N"], c[f"K_s{i}"], c["n"], c[f"k_s{i}"])
        rows.append({"scenario": name, **{k: r[k] for k in (
            "n_population", "n_rule_flags", "n_ml_flags", "n_overlap", "expected_overlap", "log_p")}})
    schema = T.StructType([T.StructField("scenario", T.StringType())] + [
        f for f in OVERLAP_SCHEMA.fields
        if f.name in ("n_population", "n_rule_flags", "n_ml_flags", "n_overlap", "expected_overlap", "log_p")
    ])
    return df.sparkSession.createDataFrame(rows, schema)


def bootstrap_rate_ci(df: DataFrame, value: str, by: str, n_boot: int = 2000, seed: int = 42,
                      scale: float = 100.0, dp: int = 3) -> DataFrame:
    """Bootstrap interval of the mean of a 0/1 column per group.

    Resampling ``n`` 0/1 values with replacement has a Binomial(n, p) count,
    so each group needs only its count and sum; the ``n_boot`` draws run in
    one task per group on those two numbers.
    """
    counts = df.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col(value).cast("long")).alias("k")
    )
    schema = T.StructType(
        [df.schema[by], T.StructField("n", T.LongType()), T.StructField("n_flagged", T.LongType()),
         T.StructField("point", T.DoubleType()),
         T.StructField("ci_low", T.DoubleType()), T.StructField("ci_high", T.DoubleType())]
    )

    def draw(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, r in pdf.iterrows():
            n, k = int(r["n"]), int(r["k"])
            key = str(r[by])
            rng = np.random.default_rng([seed, abs(hash_text(key))])
            p = k / n
            means = rng.binomial(n, p, size=n_boot) / n * scale
            lo, hi = np.percentile(means, [2.5, 97.5])
            out.append({by: r[by], "n": n, "n_flagged": k, "point": rint_dp(p * scale, dp),
                        "ci_low": rint_dp(float(lo), dp), "ci_high": rint_dp(float(hi), dp)})
        return pd.DataFrame(out, columns=[f.name for f in schema.fields])

    return counts.groupBy(by).applyInPandas(draw, schema)


# Values of a group up to which they are resampled by drawing from their list.
SMALL_GROUP = 1_000


def bootstrap_mean_ci(df: DataFrame, values: Sequence[str], by: str, key: str = "record_id",
                      n_boot: int = 2000, seed: int = 42) -> DataFrame:
    """Bootstrap intervals of the mean of numeric columns per group.

    Returns a row per column and group: ``column_name``, ``by``, ``n`` (non-null
    values), ``point`` (their mean), ``ci_low`` and ``ci_high``, the 2.5th and 97.5th
    percentiles of the mean over ``n_boot`` resamples; null where there are no values.

    Every row draws its own number of occurrences in each resample from ``key`` and
    ``seed``, so one pass adds up all resamples. Those numbers are independent,
    which changes the spread by about 1/n; groups of up to ``SMALL_GROUP`` values are
    drawn from their list instead. Means are taken about the group's smallest value,
    so equal values give exactly that value.
    """
    values = list(values)
    numbers = df.select(by, F.col(key).cast("long").alias("key"), *[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(values)])
    about = lambda i: F.struct(
        F.lit(i).alias("i"), F.lit(values[i]).alias("column_name"), F.count(f"x{i}").alias("n"),
        F.min(f"x{i}").alias("low"), F.max(f"x{i}").alias("high"), F.avg(f"x{i}").alias("mean"),
    )
    groups = numbers.groupBy(by).agg(F.array(*map(about, range(len(values)))).alias("columns"))
    groups = store_new(groups.withColumn("g", F.monotonically_increasing_id()), "resampled-groups")
    placed = join_lookup(numbers.withColumn("_by", F.col(by)).drop(by), groups.withColumnRenamed(by, "_g"), F.col("_by").eqNullSafe(F.col("_g")), "inner")
    from_low = [(F.col(f"x{i}") - F.col("columns")[i]["low"]).alias(f"x{i}") for i in range(len(values))]
    rows = placed.select("g", "key", *from_low)
    drawn = "g long, i int, resample int, n double, total double"

    def sums(g: int, i: int, n: np.ndarray, total: np.ndarray) -> pa.RecordBatch:
        columns = (np.full(n_boot, g), np.full(n_boot, i, np.int32), np.arange(n_boot, dtype=np.int32), n, total)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["g", "i", "resample", "n", "total"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for whole in batches:
            for at in range(0, whole.num_rows, 1024):
                batch = whole.slice(at, 1024)
                x = np.array([batch.column(f"x{i}").to_numpy(zero_copy_only=False) for i in range(len(values))])
                there = ~np.isnan(x)
                both = np.vstack([there, np.where(there, x, 0.0)])
                weights = poisson_weights(batch.column("key").to_numpy(), n_boot, seed)
                of = batch.column("g").to_numpy()
                for g in np.unique(of).tolist():
                    totals[g] = totals.get(g, 0) + both[:, of == g] @ weights[of == g]
        for g, total in totals.items():
            for i in range(len(values)):
                yield sums(g, i, total[i], total[len(values) + i])

    def draw(table: pa.Table) -> pa.Table:
        g, i = table["g"][0].as_py(), table["i"][0].as_py()
        x = np.sort(table["x"].to_numpy())
        picks = np.random.default_rng([seed, len(x)]).integers(0, len(x), (n_boot, len(x)))
        return pa.Table.from_batches([sums(g, i, np.full(n_boot, float(len(x))), x[picks].sum(axis=1))])

    sizes = groups.select(by, "g", F.inline("columns"))
    small = sizes.where(F.col("n") <= SMALL_GROUP).select("g", "i")
    cells = rows.select("g", F.posexplode(F.array(*[f"x{i}" for i in range(len(values))])).alias("i", "x")).where("x is not null")
    exact = join_lookup(cells, small, ["g", "i"], "inner").groupBy("g", "i").applyInArrow(draw, drawn)
    large = join_lookup(rows.mapInArrow(add_up, drawn), small, ["g", "i"], "left_anti").select(exact.columns)
    means = large.union(exact).groupBy("g", "i", "resample").agg((F.sum("total") / F.sum("n")).alias("mean"))
    bounds = means.groupBy("g", "i").agg(F.percentile("mean", F.array(F.lit(0.025), F.lit(0.975))).alias("ci"))
    return sizes.join(bounds, ["g", "i"], "left").select(
        "column_name", by, "n", F.when(F.col("low") == F.col("high"), F.col("low")).otherwise(F.col("mean")).alias("point"),
        (F.col("low") + F.col("ci")[0]).alias("ci_low"), (F.col("low") + F.col("ci")[1]).alias("ci_high"),
    )


def rate_ordering(flags: DataFrame, periods: Sequence[str]) -> DataFrame:
    """Flag rates per period of each variant, and whether all variants of a check rank the periods alike.

    ``flags`` has ``check_name``, ``variant``, ``period`` and ``flag``. Equal rates
    are ties; a period without rows has no rate, which makes its check unstable.
    """
    here = {p: F.col("period") == p for p in periods}
    counts = flags.groupBy("check_name", "variant").agg(
        *[F.count_if(c).alias(f"n_{p}") for p, c in here.items()],
        *[F.count_if(c & F.col("flag")).alias(f"_k_{p}") for p, c in here.items()],
    )
    rates = [round_dp(F.try_divide(F.col(f"_k_{p}") * 100.0, F.col(f"n_{p}")), 3).alias(f"rate_{p}_pct") for p in periods]
    rated = counts.select("check_name", "variant", *[f"n_{p}" for p in periods], *rates)
    signs = [F.signum(F.col(f"rate_{a}_pct") - F.col(f"rate_{b}_pct")) for a, b in itertools.combinations(periods, 2)]
    rated = rated.withColumn("_order", F.concat(*[x.cast("int").cast("string") for x in signs]))
    check = Window.partitionBy("check_name")  # a check has a handful of variants
    stable = (F.min("_order").over(check) == F.max("_order").over(check)) & (F.count_if(F.col("_order").isNull()).over(check) == 0)
    return rated.withColumn("order_stable", F.coalesce(stable, F.lit(False))).drop("_order")


def hash_text(s: str) -> int:
    """A stable 32-bit hash of a text key (Python's own hash is salted per process)."""
    h = 2166136261
    for b in s.encode("utf-8"):
        h = ((h ^ b) * 16777619) & 0xFFFFFFFF
    return h


def average_ranks(df: DataFrame, value: str, by: Sequence[str] = (), out: str = "_rank") -> DataFrame:
    """Add 1-based average ranks of ``value`` within groups ``by`` (ties share
    their mean rank; NULL values get no rank). Skew-safe.

    Distinct values are counted first; the rows before each value are a
    running sum of those counts in value order, from :func:`sequence_within`.
    Rows with a common value are not gathered to receive their rank.
    """
    by = list(by)
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*by, value)
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    seq = sequence_within(counts, by, [F.col(value).asc()], count_before={"_before": F.col("_c")})
    ranks = seq.select(*by, value, "_c", (F.col("_before") + (F.col("_c") + 1) / 2.0).alias(out))
    return join_group_values(df, ranks, [*by, value], "_c", F.col(value).isNotNull()).drop("_c")


def _exact_mwu_sf(u: float, n1: int, n2: int) -> float:
    """P(U >= u) without ties, from the number of rank arrangements for each U.

    The counts are the coefficients of ``prod((1 - q^(n+i)) / (1 - q^i))`` for ``i`` up to
    the smaller group, which has to be small. With the denominators brought to a common
    power, a sum of coefficients is a sum of few binomials, however large ``n`` is.
    """
    small, large = sorted((n1, n2))
    period = math.lcm(*range(1, small + 1))
    top = [1] + [0] * (period * (small + 1))
    for step in [1, *range(1, small + 1)]:  # the first factor adds up the coefficients
        for k in range(len(top) - 1, period - 1, -1):
            top[k] -= top[k - period]
        for k in range(step, len(top)):
            top[k] += top[k - step]

    def up_to(k: int) -> int:
        """Partitions of at most ``k`` into parts of at most ``small``."""
        return sum(top[j] * math.comb((k - j) // period + small, small) for j in range(k % period, min(k + 1, len(top)), period))

    most = n1 * n2 - math.ceil(u)  # U is symmetric
    ways = 0
    for taken in range(small + 1):
        for which in itertools.combinations(range(1, small + 1), taken):
            rest = most - sum(which) - taken * large
            if rest >= 0:
                ways += (-1) ** taken * up_to(rest)
    return ways / math.comb(n1 + n2, small)


def mann_whitney_row(n1: int, n2: int, rank_sum_1: float, tie_term: float) -> dict:
    """U of sample 1, two-sided p and effect size from aggregated rank sums.

    Normal approximation with tie and continuity corrections; exact when
    one of the samples has at most 8 rows and there are no ties.
    """
    if n1 == 0 or n2 == 0:
        return {"u_statistic": None, "p_value": None, "effect_size": None}
    u1 = rank_sum_1 - n1 * (n1 + 1) / 2.0
    u2 = n1 * n2 - u1
    big = max(u1, u2)
    n = n1 + n2
    if min(n1, n2) <= 8 and tie_term == 0:
        p = min(1.0, 2.0 * _exact_mwu_sf(big, n1, n2))
    else:
        mu = n1 * n2 / 2.0
        var = n1 * n2 / 12.0 * ((n + 1) - tie_term / (n * (n - 1)))
        p = 1.0 if var <= 0 else min(1.0, 2.0 * normal_sf((big - mu - 0.5) / math.sqrt(var)))
    return {"u_statistic": u1, "p_value": p, "effect_size": 1.0 - 2.0 * u1 / (n1 * n2)}


def mann_whitney(df: DataFrame, value: str, group: str, pairs: Sequence[tuple]) -> DataFrame:
    """Mann-Whitney tests of ``value`` between group pairs.

    Per pair: medians, sizes, U, two-sided p and effect size (4 dp). Ranks
    are average ranks over the pair's combined rows (skew-safe); rank sums
    and the tie term ``sum(t^3 - t)`` are aggregates.
    """
    spark = df.sparkSession
    rows = []
    base = df.select(group, value).where(F.col(value).isNotNull())
    for a, b in pairs:
        sub = base.where(F.col(group).isin(a, b))
        ranked = average_ranks(sub, value, [], "_rk")
        sums = ranked.groupBy(group).agg(F.count(F.lit(1)).alias("n"), F.sum("_rk").alias("r")).collect()
        ties = sub.groupBy(value).agg(F.count(F.lit(1)).alias("t")).agg(
            F.coalesce(F.sum(F.col("t").cast("double") ** 3 - F.col("t")), F.lit(0.0)).alias("tt")
        ).first()["tt"]
        med = {r[group]: r["m"] for r in exact_quantiles(sub, value, [group], {"m": 0.5}).collect()}
        got = {r[group]: (r["n"], r["r"]) for r in sums}
        n1, r1 = got.get(a, (0, 0.0))
        n2, _ = got.get(b, (0, 0.0))
        res = mann_whitney_row(int(n1), int(n2), float(r1 or 0.0), float(ties or 0.0))
        rows.append({
            "group_a": a, "group_b": b, "median_a": med.get(a), "median_b": med.get(b),
            "n_a": int(n1), "n_b": int(n2), "u_statistic": res["u_statistic"], "p_value": res["p_value"],
            "effect_size": rint_dp(res["effect_size"], 4) if res["effect_size"] is not None else None,
        })
    schema = ("group_a string, group_b string, median_a double, median_b double, n_a long, n_b long, "
              "u_statistic double, p_value double, effect_size double")
    return spark.createDataFrame(rows, schema)


def spearman(df: DataFrame, x: str, y: str) -> tuple:
    """Spearman correlation of two columns and its two-sided t-test p-value."""
    rx = average_ranks(df.select(x, y), x, [], "_rx")
    both = average_ranks(rx, y, [], "_ry")
    r = both.agg(F.corr("_rx", "_ry").alias("rho"), F.count(F.lit(1)).alias("n")).first()
    rho, n = r["rho"], r["n"]
    if rho is None or n < 3:
        return rho, None
    if abs(rho) >= 1:
        return rho, 0.0
    t = rho * math.sqrt((n - 2) / (1 - rho * rho))
    return rho, student_t_two_sided(t, n - 2)
