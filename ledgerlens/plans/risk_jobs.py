"""Jobs of supplier risk and network analysis built on forest scores and rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.probability import rint_dp
from ledgerlens.operators import graph, risk, stats
from ledgerlens.plans.forest_jobs import forest_scores
from ledgerlens.plans.graph_jobs import cooc, edges, hubs, nodes
from ledgerlens.plans.study import Study, store


def scored_spend(s: Study) -> DataFrame:
    """Spend rows with forest scores and rule flags (one row per spend row)."""
    return s.stage(
        "scored_spend",
        lambda: s.spend()
        .select("record_id", "supplier", "supplier_norm", "amount", "category", "period", "year_month")
        .join(forest_scores(s).select("record_id", "anomaly_score", "is_anomaly"), "record_id")
        .join(s.rules().select("record_id", "rule_flagged"), "record_id", "left"),
    )


def signals(s: Study) -> DataFrame:
    return s.stage("signals", lambda: store(s.spark, risk.supplier_signals(scored_spend(s)), "supplier_signals"))


def signals_with_hubs(s: Study) -> DataFrame:
    return s.stage("signals_with_hubs", lambda: store(s.spark, risk.attach_hub_status(signals(s), hubs(s)), "signals_with_hubs"))


def risk_table(s: Study) -> DataFrame:
    return s.stage(
        "risk",
        lambda: store(
            s.spark,
            risk.supplier_risk_score(signals_with_hubs(s), s.cfg.risk_weights, s.cfg.tier_percentiles, s.cfg.risk_min_txns),
            "supplier_risk",
        ),
    )


def communities(s: Study) -> DataFrame:
    return s.stage("communities", lambda: store(s.spark, graph.detect_communities(cooc(s)), "communities"))


def betweenness_table(s: Study) -> DataFrame:
    return s.stage(
        "betweenness",
        lambda: store(s.spark, graph.betweenness(edges(s), s.cfg.betweenness_sources, s.cfg.seed), "betweenness"),
    )


def run_supplier_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signals(Study.of(spark, tables_dir))


def run_attach_hub_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signals_with_hubs(Study.of(spark, tables_dir))


def run_supplier_risk_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk_table(Study.of(spark, tables_dir))


def run_risk_tier_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.risk_tier_counts(risk_table(Study.of(spark, tables_dir)))


def run_top_risk_suppliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.top_risk_suppliers(risk_table(Study.of(spark, tables_dir)), 15)


def _hub_vs_other(df: DataFrame, value: str, hub_col: str, scale: float, dp: int, prefix: str) -> DataFrame:
    """Counts, means, U and p of ``value`` between hub and non-hub rows."""
    valid = df.where(F.col(hub_col).isNotNull()).withColumn(
        "_g", F.when(F.col(hub_col), F.lit("hub")).otherwise(F.lit("non_hub"))
    )
    mw = stats.mann_whitney(valid, value, "_g", [("hub", "non_hub")]).first()
    means = {r["_g"]: r["m"] for r in valid.groupBy("_g").agg(F.avg(value).alias("m")).collect()}
    row = {
        "n_hub": mw["n_a"], "n_non_hub": mw["n_b"],
        f"mean_{prefix}_hub": rint_dp(means["hub"] * scale, dp) if means.get("hub") is not None else None,
        f"mean_{prefix}_non_hub": rint_dp(means["non_hub"] * scale, dp) if means.get("non_hub") is not None else None,
        "mann_whitney_u": mw["u_statistic"], "p_value": mw["p_value"],
    }
    schema = (f"n_hub long, n_non_hub long, mean_{prefix}_hub double, mean_{prefix}_non_hub double, "
              "mann_whitney_u double, p_value double")
    if not (mw["n_a"] and mw["n_b"]):
        return df.sparkSession.createDataFrame([], schema)
    return df.sparkSession.createDataFrame([row], schema)


def run_hub_risk_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Composite risk of hub against non-hub suppliers; empty unless both exist."""
    return _hub_vs_other(risk_table(Study.of(spark, tables_dir)), "composite_risk_score", "is_hub_supplier", 1.0, 2, "risk_score")


def run_hub_anomaly_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean supplier anomaly rate (%) of hub against non-hub supplier nodes."""
    s = Study.of(spark, tables_dir)
    rates = graph.member_anomaly_rates(scored_spend(s))
    matched = hubs(s).join(rates, "node")
    return _hub_vs_other(matched, "anomaly_rate", "is_hub_supplier", 100.0, 3, "anomaly_rate_pct")


def run_betweenness_centrality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return betweenness_table(Study.of(spark, tables_dir))


def run_detect_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return communities(Study.of(spark, tables_dir))


def run_community_modularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Study.of(spark, tables_dir)
    return graph.modularity(cooc(s), communities(s))


def run_community_anomaly_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Study.of(spark, tables_dir)
    return graph.community_anomaly_ranking(communities(s), graph.member_anomaly_rates(scored_spend(s)), 3, 15)


def run_network_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole graph job: per buyer and supplier node, degree metrics, betweenness,
    hub flags, co-occurrence community and anomaly rate."""
    s = Study.of(spark, tables_dir)
    out = nodes(s).join(betweenness_table(s), ["node_type", "node"], "left")
    h = hubs(s).withColumn("node_type", F.lit("supplier"))
    out = out.join(h, ["node_type", "node"], "left")
    comm = communities(s).withColumn("node_type", F.lit("supplier"))
    out = out.join(comm, ["node_type", "node"], "left")
    rates = graph.member_anomaly_rates(scored_spend(s)).withColumn("node_type", F.lit("supplier"))
    return out.join(rates, ["node_type", "node"], "left")
