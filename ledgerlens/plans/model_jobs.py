"""Jobs building detector inputs, simple detectors, tests over flags and samples.

``*_SQL`` constants state the same results in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.config import FEATURES
from ledgerlens.functions.numeric import seeded_uniform
from ledgerlens.operators import detectors, stats
from ledgerlens.operators.features import feature_drift
from ledgerlens.plans.rules_jobs import with_rules
from ledgerlens.plans.panel_sql import with_panel
from ledgerlens.plans.study import Study
from ledgerlens.schema import PANEL_COLUMNS


def run_impute_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Study.of(spark, tables_dir).features()


def run_standardise_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Study.of(spark, tables_dir).standardised()


# The month of the year is the same for all rows of a month.
DRIFTING = tuple(c for c in FEATURES if c != "month")


def run_feature_drift_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the model's inputs have moved from those it was fitted on, to tell when to fit it again."""
    s = Study.of(spark, tables_dir)
    return feature_drift(s.features(), s.panel(), DRIFTING)


def run_new_supplier_amount_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return detectors.new_supplier_amount_baseline(Study.of(spark, tables_dir).panel())


def baseline_flags(s: Study) -> DataFrame:
    """Flags of the new-supplier baseline detector cut at the 98th percentile."""
    return s.stage(
        "baseline_flags",
        lambda: detectors.flag_top_percentile(
            detectors.new_supplier_amount_baseline(s.panel()), s.cfg.flag_percentile
        ),
    )


def run_flag_top_percentile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baseline_flags(Study.of(spark, tables_dir))


def seeded_sample(df: DataFrame, n: int, seed: int, key: str = "record_id") -> DataFrame:
    """Exactly ``min(n, rows)`` distinct rows, chosen by a seeded hash of the key.

    The choice depends only on seed and keys, never on layout; the planner
    keeps the ``n`` smallest per partition (TakeOrderedAndProject).
    """
    u = seeded_uniform(seed, "sample", key)
    return df.withColumn("_u", u).orderBy("_u", key).limit(n).drop("_u")


def run_seeded_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Study.of(spark, tables_dir)
    return seeded_sample(s.panel(), 2000, s.cfg.seed).select(*PANEL_COLUMNS)


def _overlap_frame(s: Study) -> DataFrame:
    flags = baseline_flags(s).select("record_id", "is_anomaly")
    return s.rules().join(flags, "record_id", "left")


def run_rule_overlap_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlap of the baseline detector's flags with rule flags over all panel rows."""
    return stats.overlap_test(_overlap_frame(Study.of(spark, tables_dir)), "is_anomaly", "rule_flagged")


RULE_SETS = {
    "all_4_rules": ("flag_direct_award_covid", "flag_price_spike", "flag_new_supplier_large_covid", "flag_round_amount"),
    "excl_r3_new_supplier_rule": ("flag_direct_award_covid", "flag_price_spike", "flag_round_amount"),
}


def run_rule_overlap_by_rule_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.overlap_by_rule_set(_overlap_frame(Study.of(spark, tables_dir)), "is_anomaly", RULE_SETS)


def run_bootstrap_rate_ci(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Study.of(spark, tables_dir)
    return stats.bootstrap_rate_ci(s.spend(), "is_new_supplier", "period", s.cfg.n_bootstrap, s.cfg.seed).select(
        "period", "n", "point", "ci_low", "ci_high"
    )


RESAMPLED_COLUMNS = ("amount", "log_amount", "days_since_last_txn", "supplier_txn_seq")


def run_bootstrap_mean_ci(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bootstrap intervals of the mean of what is paid, how often and to whom, per period."""
    s = Study.of(spark, tables_dir)
    return stats.bootstrap_mean_ci(s.spend(), RESAMPLED_COLUMNS, "period", n_boot=s.cfg.n_bootstrap, seed=s.cfg.seed)


_FEATURES_SQL = """, med_days AS (SELECT quantile_cont(days_since_last_txn, 0.5) AS m FROM spend),
feats AS (SELECT record_id, log_amount, coalesce(amount_zscore_category, 0.0) AS amount_zscore_category,
  coalesce(days_since_last_txn, (SELECT m FROM med_days)) AS days_since_last_txn,
  CAST(supplier_txn_seq AS DOUBLE) AS supplier_txn_seq, CAST(CAST(is_new_supplier AS INTEGER) AS DOUBLE) AS is_new_supplier,
  CAST(month AS DOUBLE) AS month, CAST(day_of_week AS DOUBLE) AS day_of_week FROM spend)
"""

IMPUTE_FEATURES_SQL = with_panel(_FEATURES_SQL + "SELECT * FROM feats")

_MOMENTS = ",\n".join(
    f"avg({c}) AS mu_{c}, CASE WHEN coalesce(stddev_pop({c}), 0) = 0 THEN 1.0 ELSE stddev_pop({c}) END AS sd_{c}"
    for c in FEATURES
)
STANDARDISE_FEATURES_SQL = with_panel(
    _FEATURES_SQL
    + f""", mom AS (SELECT {_MOMENTS} FROM feats WHERE record_id IN (SELECT record_id FROM spend WHERE period = 'pre_covid'))
SELECT record_id, """
    + ", ".join(f"({c} - mu_{c}) / sd_{c} AS {c}" for c in FEATURES)
    + " FROM feats, mom"
)

FEATURE_DRIFT_BY_MONTH_SQL = with_panel(
    _FEATURES_SQL
    + f""", wide AS (SELECT year_month, period = 'pre_covid' AS early, {", ".join(f"feats.{c}" for c in DRIFTING)}
  FROM feats JOIN spend USING (record_id)),
long AS (SELECT * FROM wide UNPIVOT (value FOR feature IN ({", ".join(DRIFTING)}))),
marks AS (SELECT feature, value, CAST(count(*) FILTER (early) AS DOUBLE) AS early FROM long GROUP BY ALL),
counts AS (SELECT feature, value, year_month, count(*) AS n FROM long GROUP BY ALL),
grid AS (SELECT feature, value, early, year_month, coalesce(n, 0) AS n
  FROM marks CROSS JOIN (SELECT DISTINCT year_month FROM long) LEFT JOIN counts USING (feature, value, year_month)),
apart AS (SELECT feature, year_month, abs(sum(n) OVER upto / sum(n) OVER whole - sum(early) OVER upto / nullif(sum(early) OVER whole, 0)) AS d
  FROM grid WINDOW whole AS (PARTITION BY feature, year_month), upto AS (PARTITION BY feature, year_month ORDER BY value)),
means AS (SELECT year_month, feature, count(*) AS n, avg(value) AS mean FROM long GROUP BY ALL),
early_means AS (SELECT feature, avg(value) FILTER (early) AS baseline_mean FROM long GROUP BY ALL)
SELECT year_month, feature, n, mean, baseline_mean, distance
FROM means JOIN early_means USING (feature) JOIN (SELECT feature, year_month, max(d) AS distance FROM apart GROUP BY ALL) USING (feature, year_month)"""
)

_BASELINE_SQL = """, sc AS (SELECT record_id, CASE WHEN is_new_supplier THEN coalesce(amount_zscore_category, 0.0) ELSE -1e6 END AS anomaly_score FROM spend),
cutp AS (SELECT quantile_cont(anomaly_score, 0.98) AS c FROM sc),
bflag AS (SELECT record_id, anomaly_score, coalesce(CASE WHEN (SELECT c FROM cutp) = -1e6 THEN anomaly_score > (SELECT c FROM cutp)
  ELSE anomaly_score >= (SELECT c FROM cutp) END, false) AS is_anomaly FROM sc)
"""

NEW_SUPPLIER_AMOUNT_BASELINE_SQL = with_panel(_BASELINE_SQL + "SELECT record_id, anomaly_score FROM sc")
FLAG_TOP_PERCENTILE_SQL = with_panel(_BASELINE_SQL + "SELECT * FROM bflag")

SEEDED_SAMPLE_SQL = with_panel(
    """SELECT * EXCLUDE (_u) FROM (SELECT *, CAST(CAST(('0x' || substr(md5('42|sample|' || CAST(record_id AS VARCHAR)), 1, 13)) AS UBIGINT) AS DOUBLE) / 4503599627370496.0 AS _u FROM panel)
ORDER BY _u, record_id LIMIT 2000"""
)


_POP_SQL = _BASELINE_SQL + """, pop AS (SELECT r.*, coalesce(f.is_anomaly, false) AS ml FROM rules2 r LEFT JOIN bflag f USING (record_id))
"""


def _hyper_sql(name: str, rule: str) -> str:
    return f""", cnt_{name} AS (SELECT CAST(count(*) AS BIGINT) AS pop_n, CAST(sum(CAST({rule} AS INTEGER)) AS BIGINT) AS rule_n,
  CAST(sum(CAST(ml AS INTEGER)) AS BIGINT) AS ml_n, CAST(sum(CAST(ml AND {rule} AS INTEGER)) AS BIGINT) AS both_n FROM pop),
xs_{name} AS (SELECT pop_n, rule_n, ml_n, both_n, unnest(generate_series(greatest(both_n, ml_n - (pop_n - rule_n)), least(ml_n, rule_n))) AS x FROM cnt_{name}),
terms_{name} AS (SELECT lgamma(rule_n + 1) - lgamma(x + 1) - lgamma(rule_n - x + 1) + lgamma(pop_n - rule_n + 1) - lgamma(ml_n - x + 1)
  - lgamma(pop_n - rule_n - ml_n + x + 1) - (lgamma(pop_n + 1) - lgamma(ml_n + 1) - lgamma(pop_n - ml_n + 1)) AS t FROM xs_{name}),
res_{name} AS (SELECT CAST(pop_n AS BIGINT) AS n_population, CAST(rule_n AS BIGINT) AS n_rule_flags, CAST(ml_n AS BIGINT) AS n_ml_flags,
  CAST(both_n AS BIGINT) AS n_overlap,
  round_even(ml_n * rule_n * 1.0 / pop_n * 10, 0) / 10 AS expected_overlap,
  CASE WHEN ml_n > 0 THEN round_even(100.0 * both_n / ml_n * 100, 0) / 100 END AS observed_rate_pct,
  CASE WHEN pop_n > 0 THEN round_even(100.0 * rule_n / pop_n * 100, 0) / 100 END AS chance_rate_pct,
  (SELECT max(t) FROM terms_{name}) + ln((SELECT sum(exp(t - (SELECT max(t) FROM terms_{name}))) FROM terms_{name})) AS log_p
  FROM cnt_{name})
"""


RULE_OVERLAP_TEST_SQL = with_rules(
    _POP_SQL + _hyper_sql("all", "rule_flagged")
    + "SELECT *, CASE WHEN exp(log_p) > 0 THEN exp(log_p) ELSE 1e-300 END AS p_value FROM res_all"
)

RULE_OVERLAP_BY_RULE_SET_SQL = with_rules(
    _POP_SQL
    + _hyper_sql("a4", "(flag_direct_award_covid OR flag_price_spike OR flag_new_supplier_large_covid OR flag_round_amount)")
    + _hyper_sql("x3", "(flag_direct_award_covid OR flag_price_spike OR flag_round_amount)")
    + """SELECT 'all_4_rules' AS scenario, n_population, n_rule_flags, n_ml_flags, n_overlap, expected_overlap, log_p FROM res_a4
UNION ALL SELECT 'excl_r3_new_supplier_rule', n_population, n_rule_flags, n_ml_flags, n_overlap, expected_overlap, log_p FROM res_x3"""
)
