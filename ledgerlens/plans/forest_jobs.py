"""Jobs of the isolation-forest study: scores, flags, explanations, tests on scores.

The forest is fitted once per study on baseline (pre-covid) feature rows and
its node table is stored; scored rows are stored too, so every later job
reads them instead of re-scoring.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import FEATURES, PERIODS
from ledgerlens.functions.numeric import round_dp
from ledgerlens.functions.probability import rint_dp
from ledgerlens.operators import explain, forest, stats
from ledgerlens.operators.detectors import flag_top_percentile, percentile_cut
from ledgerlens.operators.panel import calendar_date, open_period_label
from ledgerlens.plans.study import Study, store
from ledgerlens.session import new_output_path


def fit_forest(s: Study, features=FEATURES, name: str = "forest") -> forest.IsolationForestModel:
    def build():
        model = forest.fit_isolation_forest(
            s.train_features().select("record_id", *features), features,
            s.cfg.n_trees, s.cfg.max_samples, s.cfg.seed,
        )
        forest.save_model(s.spark, model, new_output_path(s.spark, name))
        return model

    return s.stage(name, build)


def raw_scores(s: Study, model: forest.IsolationForestModel, features=FEATURES, name: str = "forest_scores") -> DataFrame:
    feats = s.features().select("record_id", *features)
    return s.stage(name + "_raw", lambda: store(s.spark, forest.score_rows(feats, model), name + "_raw"))


def training_cut(s: Study, model: forest.IsolationForestModel, features=FEATURES, name: str = "forest_scores") -> float:
    """The 98th percentile of the raw scores of the training rows."""

    def build():
        trained = raw_scores(s, model, features, name).join(s.train_features().select("record_id"), "record_id", "left_semi")
        return float(percentile_cut(trained, s.cfg.flag_percentile, "_raw_score"))

    return s.stage(name + "_cut", build)


def score_with(s: Study, model: forest.IsolationForestModel, features=FEATURES, name: str = "forest_scores") -> DataFrame:
    """Stored scores of all spend rows: ``anomaly_score = s - P98(s on training rows)``
    and ``is_anomaly`` at the 98th percentile of all scores."""

    def build():
        raw, cut = raw_scores(s, model, features, name), training_cut(s, model, features, name)
        periods = s.spend().select("record_id", "period")
        scored = store(
            s.spark,
            raw.join(periods, "record_id").select("record_id", "period", (F.col("_raw_score") - F.lit(cut)).alias("anomaly_score")),
            name + "_periods",
        )
        return store(s.spark, flag_top_percentile(scored, s.cfg.flag_percentile), name)

    return s.stage(name, build)


def forest_scores(s: Study) -> DataFrame:
    return score_with(s, fit_forest(s))


def run_isolation_forest_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forest score of every spend row, with the 98th-percentile flag."""
    return forest_scores(Study.of(spark, tables_dir))


def explanations(s: Study) -> DataFrame:
    def build():
        model = fit_forest(s)
        chosen = explain.explanation_set(forest_scores(s), 2000, s.cfg.seed).select("record_id", "anomaly_score", "is_anomaly")
        rows = chosen.join(s.features(), "record_id")
        shap = forest.shap_rows(rows.repartition(s.spark.sparkContext.defaultParallelism, "record_id"), model,
                                keep=("record_id", "anomaly_score", "is_anomaly"))
        return store(s.spark, shap, "shap")

    return s.stage("shap", build)


def run_shap_attributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tree SHAP of forest path length for flagged rows and 2,000 sampled others."""
    return explanations(Study.of(spark, tables_dir))


def top_anomaly_drivers(s: Study) -> DataFrame:
    top = explain.top_anomalies(forest_scores(s), 200).select("record_id", "rank")
    shap = explanations(s).join(top, "record_id")
    return explain.top_shap_driver(shap, FEATURES)


def run_top_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Study.of(spark, tables_dir)
    top = explain.top_anomalies(forest_scores(s), 200)
    return top.join(s.spend(), ["record_id", "period"]).select(
        "rank", "record_id", "anomaly_score", "period", "source", "entity", "supplier", "supplier_norm", "date",
        "amount", "category",
    )


def run_top_shap_driver_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explain.shap_driver_counts(top_anomaly_drivers(Study.of(spark, tables_dir)))


def run_score_and_explain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole scoring job: the 200 top anomalies with their dominant attribution."""
    s = Study.of(spark, tables_dir)
    drivers = top_anomaly_drivers(s)
    return drivers.select(
        "rank", "record_id", "anomaly_score", "top_shap_feature", "top_shap_value",
        *[f"shap_{f}" for f in FEATURES],
    )


PERIOD_PAIRS = (("pre_covid", "covid"), ("pre_covid", "post_covid"), ("covid", "post_covid"))


def run_mann_whitney_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mann-Whitney tests of forest scores between the three period pairs."""
    return stats.mann_whitney(forest_scores(Study.of(spark, tables_dir)), "anomaly_score", "period", PERIOD_PAIRS)


def run_threshold_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forest flags re-cut at several percentiles: counts, period rates and rule overlap."""
    s = Study.of(spark, tables_dir)
    scored = forest_scores(s).join(s.rules().select("record_id", "rule_flagged"), "record_id", "left")
    rows = []
    for p in s.cfg.sensitivity_percentiles:
        cut = percentile_cut(scored, p)
        flagged = scored.withColumn("_f", F.col("anomaly_score") >= F.lit(float(cut)))
        agg = flagged.agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if("_f").alias("n_flagged"),
            F.count_if(F.coalesce("rule_flagged", F.lit(False))).alias("K"),
            F.count_if(F.col("_f") & F.coalesce("rule_flagged", F.lit(False))).alias("k"),
            *[F.avg(F.when(F.col("period") == per, F.col("_f").cast("double"))).alias(per) for per in PERIODS],
        ).first()
        test = stats.overlap_row(agg["n"], agg["K"], agg["n_flagged"], agg["k"])
        rates = {per: (agg[per] or 0.0) * 100 for per in PERIODS}
        rows.append({
            "percentile": float(p), "cutoff": rint_dp(cut, 4), "n_flagged": agg["n_flagged"],
            "flag_rate_pct": rint_dp(100.0 * agg["n_flagged"] / agg["n"], 3),
            "pre_covid_rate_pct": rint_dp(rates["pre_covid"], 3), "covid_rate_pct": rint_dp(rates["covid"], 3),
            "post_covid_rate_pct": rint_dp(rates["post_covid"], 3),
            "n_rule_overlap": agg["k"],
            "rule_overlap_rate_pct": rint_dp(100.0 * agg["k"] / agg["n_flagged"], 3) if agg["n_flagged"] else None,
            "log_p": test["log_p"],
        })
    order = [tuple(sorted(PERIODS, key=lambda per: r[f"{per}_rate_pct"])) for r in rows]
    same = all(o == order[0] for o in order)
    strong = all(r["log_p"] < -10 for r in rows)
    for r in rows:
        r["period_order_stable"] = same
        r["all_log_p_below_minus_10"] = strong
    schema = ("percentile double, cutoff double, n_flagged long, flag_rate_pct double, pre_covid_rate_pct double, "
              "covid_rate_pct double, post_covid_rate_pct double, n_rule_overlap long, rule_overlap_rate_pct double, "
              "log_p double, period_order_stable boolean, all_log_p_below_minus_10 boolean")
    return spark.createDataFrame(rows, schema)


def _shift(d: dt.date, months: int) -> dt.date:
    m = d.month - 1 + months
    y = d.year + m // 12
    m = m % 12 + 1
    import calendar

    return dt.date(y, m, min(d.day, calendar.monthrange(y, m)[1]))


def run_period_shift_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anomaly rates per period with both covid bounds shifted by -1, 0 and +1 month.

    The three relabellings are one pass: each row is labelled under every
    shift in the same projection, then a single aggregate counts them.
    """
    s = Study.of(spark, tables_dir)
    scored = forest_scores(s).join(s.spend().select("record_id", "date"), "record_id")
    k = s.cfg.shift_months
    shifts = (-k, 0, k)
    labels = F.array(*[
        F.struct(F.lit(sh).alias("shift_months"),
                 open_period_label(calendar_date(), _shift(s.cfg.covid_start, sh), _shift(s.cfg.covid_end, sh)).alias("period"))
        for sh in shifts
    ])
    long = scored.select("is_anomaly", F.explode(labels).alias("_l")).select("_l.shift_months", "_l.period", "is_anomaly")
    out = long.groupBy("shift_months", "period").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if("is_anomaly").alias("n_flagged")
    ).withColumn("anomaly_rate_pct", round_dp(F.col("n_flagged") * 100.0 / F.col("n_rows"), 3))
    base = out.where(F.col("shift_months") == 0).select(F.col("period"), F.col("anomaly_rate_pct").alias("_b"))
    return out.join(base, "period", "left").withColumn(
        "change_vs_unshifted_pct_points", round_dp(F.col("anomaly_rate_pct") - F.col("_b"), 3)
    ).drop("_b")


def run_rate_ordering_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the periods keep their order by anomaly rate under other flag cuts and covid bounds."""
    s = Study.of(spark, tables_dir)
    scored = forest_scores(s).join(s.spend().select("record_id", "date"), "record_id")
    cuts = {p: percentile_cut(scored, p) for p in s.cfg.sensitivity_percentiles}
    k = s.cfg.shift_months
    shifts = {"baseline": 0, f"shifted_earlier_{k}m": -k, f"shifted_later_{k}m": k}

    def labelled(check: str, variant: str, period: Column, percentile: float) -> Column:
        flag = F.coalesce(F.col("anomaly_score") >= F.lit(cuts[percentile]).cast("double"), F.lit(False))
        return F.struct(F.lit(check).alias("check_name"), F.lit(variant).alias("variant"), period.alias("period"), flag.alias("flag"))

    labels = [labelled("threshold", f"{p:g}", F.col("period"), p) for p in cuts]
    for variant, months in shifts.items():
        period = open_period_label(calendar_date(), _shift(s.cfg.covid_start, months), _shift(s.cfg.covid_end, months))
        labels.append(labelled("period_shift", variant, period, s.cfg.flag_percentile))
    return stats.rate_ordering(scored.select(F.inline(F.array(*labels))), PERIODS)


def run_bootstrap_anomaly_rate_ci(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bootstrap interval of the share of flagged spend rows per period."""
    s = Study.of(spark, tables_dir)
    return stats.bootstrap_rate_ci(forest_scores(s), "is_anomaly", "period", s.cfg.n_bootstrap, s.cfg.seed)


def run_feature_ablation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refit without ``is_new_supplier``; compare flags (Jaccard) and scores (Spearman)."""
    s = Study.of(spark, tables_dir)
    reduced = tuple(f for f in FEATURES if f != "is_new_supplier")
    full = forest_scores(s)
    abl = score_with(s, fit_forest(s, reduced, "forest_ablation"), reduced, "ablation_scores")
    both = full.select("record_id", F.col("anomaly_score").alias("full_score"), F.col("is_anomaly").alias("full_flag")).join(
        abl.select("record_id", F.col("anomaly_score").alias("ablated_score"), F.col("is_anomaly").alias("ablated_flag")),
        "record_id",
    )
    from ledgerlens.operators.rules import flag_overlap

    ov = flag_overlap(both, "full_flag", "ablated_flag").first()
    rho, p = stats.spearman(both, "full_score", "ablated_score")
    row = {
        "dropped_feature": "is_new_supplier", "n_features_full": len(FEATURES), "n_features_ablated": len(reduced),
        "n_flagged_full": ov["n_a"], "n_flagged_ablated": ov["n_b"], "n_flagged_both": ov["n_both"],
        "jaccard": rint_dp(ov["jaccard"], 4) if ov["jaccard"] is not None else None,
        "spearman_rho": rint_dp(rho, 4) if rho is not None else None, "spearman_p": p,
    }
    schema = ("dropped_feature string, n_features_full int, n_features_ablated int, n_flagged_full long, "
              "n_flagged_ablated long, n_flagged_both long, jaccard double, spearman_rho double, spearman_p double")
    return spark.createDataFrame([row], schema)
