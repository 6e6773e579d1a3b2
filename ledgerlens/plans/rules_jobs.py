"""Jobs applying the audit rules and summarising their flags; category tables.

``*_SQL`` constants state the same results in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import categories, rules
from ledgerlens.operators.describe import flag_rates
from ledgerlens.plans.panel_sql import with_panel
from ledgerlens.plans.study import Study, store
from ledgerlens.schema import PANEL_COLUMNS, RULE_FLAG_COLUMNS


def run_flag_direct_award_covid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.flag_direct_award_covid(Study.of(spark, tables_dir).panel())


def run_flag_price_spike(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.flag_price_spike(Study.of(spark, tables_dir).panel(), k=3.0)


def run_flag_new_supplier_large_covid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.flag_new_supplier_large_covid(Study.of(spark, tables_dir).panel(), q=0.9)


def run_flag_round_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.flag_round_amount(Study.of(spark, tables_dir).panel(), unit=10000.0)


def run_apply_audit_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four rules per panel row; the flag table is stored."""
    return Study.of(spark, tables_dir).rules()


def run_rule_flag_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    flagged = Study.of(spark, tables_dir).flagged_panel()
    return flag_rates(flagged, list(RULE_FLAG_COLUMNS) + ["rule_flagged"], "period").select(
        "flag", "period", "n_rows", "n_flagged", "pct_flagged"
    )


def run_severity_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.severity_by_period(Study.of(spark, tables_dir).flagged_panel())


def run_flag_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.flag_overlap(Study.of(spark, tables_dir).rules(), "flag_price_spike", "flag_round_amount")


def rule_flags_star_table(flagged: DataFrame) -> DataFrame:
    """Panel columns, rule columns, the period label and the rule severity."""
    return flagged.select(
        *PANEL_COLUMNS,
        *RULE_FLAG_COLUMNS,
        "rule_flag_count",
        "rule_flagged",
        rules.period_label_column().alias("period_label"),
        rules.severity_column().alias("rule_flag_severity"),
    )


def run_rule_flags_star_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the flagged panel partitioned by record type and period and read
    it back with its explicit schema."""
    s = Study.of(spark, tables_dir)
    table = rule_flags_star_table(s.flagged_panel())
    return store(spark, table, "rule_flags_star", partition_by=("record_type", "period"))


def run_category_period_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return categories.category_period_table(Study.of(spark, tables_dir).panel())


def run_category_shock_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    cells = categories.category_period_table(Study.of(spark, tables_dir).panel())
    return categories.category_shock_ranking(cells)


def run_top_shock_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    cells = categories.category_period_table(Study.of(spark, tables_dir).panel())
    return categories.top_shock_categories(categories.category_shock_ranking(cells), k=15)


_RULES_SQL = """, med AS (
  SELECT entity_norm, supplier_norm, quantile_cont(amount, 0.5) AS m FROM spend GROUP BY entity_norm, supplier_norm),
cut AS (SELECT quantile_cont(amount, 0.9) AS c FROM spend WHERE period = 'covid'),
fl AS (
  SELECT p.record_id,
    (p.record_type = 'contract_notice' AND p.period = 'covid'
      AND coalesce(lower(p.category) IN ('limited', 'direct', 'negotiated without prior publication'), false)) AS flag_direct_award_covid,
    (p.record_type = 'trust_spend' AND coalesce(p.amount > 3 * greatest(med.m, 1.0), false)) AS flag_price_spike,
    (p.record_type = 'trust_spend' AND p.period = 'covid' AND p.is_new_supplier
      AND coalesce(p.amount > (SELECT c FROM cut), false)) AS flag_new_supplier_large_covid,
    (p.record_type = 'trust_spend' AND p.amount >= 10000 AND p.amount % 10000 = 0) AS flag_round_amount
  FROM panel p LEFT JOIN med ON p.entity_norm IS NOT DISTINCT FROM med.entity_norm
     AND p.supplier_norm IS NOT DISTINCT FROM med.supplier_norm AND p.record_type = 'trust_spend'),
rules AS (
  SELECT *, CAST(CAST(flag_direct_award_covid AS INTEGER) + CAST(flag_price_spike AS INTEGER)
      + CAST(flag_new_supplier_large_covid AS INTEGER) + CAST(flag_round_amount AS INTEGER) AS INTEGER) AS rule_flag_count
  FROM fl),
rules2 AS (SELECT *, rule_flag_count > 0 AS rule_flagged FROM rules),
flagged AS (SELECT panel.*, r.flag_direct_award_covid, r.flag_price_spike, r.flag_new_supplier_large_covid,
  r.flag_round_amount, r.rule_flag_count, r.rule_flagged FROM panel JOIN rules2 r USING (record_id))
"""


def with_rules(select_sql: str) -> str:
    return with_panel(_RULES_SQL + select_sql)


FLAG_DIRECT_AWARD_COVID_SQL = with_rules("SELECT record_id, flag_direct_award_covid FROM rules2")
FLAG_PRICE_SPIKE_SQL = with_rules("SELECT record_id, flag_price_spike FROM rules2")
FLAG_NEW_SUPPLIER_LARGE_COVID_SQL = with_rules("SELECT record_id, flag_new_supplier_large_covid FROM rules2")
FLAG_ROUND_AMOUNT_SQL = with_rules("SELECT record_id, flag_round_amount FROM rules2")
APPLY_AUDIT_RULES_SQL = with_rules(
    "SELECT record_id, flag_direct_award_covid, flag_price_spike, flag_new_supplier_large_covid, "
    "flag_round_amount, rule_flag_count, rule_flagged FROM rules2"
)

RULE_FLAG_RATES_SQL = with_rules(
    """, lng AS (
  SELECT period, 'flag_direct_award_covid' AS flag, flag_direct_award_covid AS v FROM flagged
  UNION ALL SELECT period, 'flag_price_spike', flag_price_spike FROM flagged
  UNION ALL SELECT period, 'flag_new_supplier_large_covid', flag_new_supplier_large_covid FROM flagged
  UNION ALL SELECT period, 'flag_round_amount', flag_round_amount FROM flagged
  UNION ALL SELECT period, 'rule_flagged', rule_flagged FROM flagged)
SELECT flag, period, CAST(count(*) AS BIGINT) AS n_rows, CAST(sum(CASE WHEN v THEN 1 ELSE 0 END) AS BIGINT) AS n_flagged,
  sum(CASE WHEN v THEN 1 ELSE 0 END) * 100.0 / count(*) AS pct_flagged FROM lng GROUP BY flag, period"""
)

_LABELS = """CASE period WHEN 'pre_covid' THEN 'Pre-COVID' WHEN 'covid' THEN 'COVID' WHEN 'post_covid' THEN 'Post-COVID' END"""
_SEVERITY = """CASE WHEN rule_flag_count <= 0 THEN 'None' WHEN rule_flag_count = 1 THEN 'Single'
  WHEN rule_flag_count = 2 THEN 'Double' ELSE 'Triple+' END"""

SEVERITY_BY_PERIOD_SQL = with_rules(
    f""", c AS (SELECT {_LABELS} AS period_label, {_SEVERITY} AS severity, count(*) AS n FROM flagged GROUP BY 1, 2),
g AS (SELECT * FROM (VALUES ('Pre-COVID'), ('COVID'), ('Post-COVID')) p(period_label),
      (VALUES ('None'), ('Single'), ('Double'), ('Triple+')) s(severity))
SELECT g.period_label, g.severity, CAST(coalesce(c.n, 0) AS BIGINT) AS n_rows FROM g LEFT JOIN c USING (period_label, severity)"""
)

FLAG_OVERLAP_SQL = with_rules(
    """, c AS (SELECT
  CAST(sum(CASE WHEN flag_price_spike THEN 1 ELSE 0 END) AS BIGINT) AS n_a,
  CAST(sum(CASE WHEN flag_round_amount THEN 1 ELSE 0 END) AS BIGINT) AS n_b,
  CAST(sum(CASE WHEN flag_price_spike AND flag_round_amount THEN 1 ELSE 0 END) AS BIGINT) AS n_both,
  CAST(sum(CASE WHEN flag_price_spike AND NOT flag_round_amount THEN 1 ELSE 0 END) AS BIGINT) AS n_a_only,
  CAST(sum(CASE WHEN flag_round_amount AND NOT flag_price_spike THEN 1 ELSE 0 END) AS BIGINT) AS n_b_only
  FROM rules2)
SELECT *, CASE WHEN n_a > 0 THEN n_both * 100.0 / n_a END AS pct_of_a,
  CASE WHEN n_a + n_b - n_both > 0 THEN n_both * 1.0 / (n_a + n_b - n_both) END AS jaccard FROM c"""
)

_CELLS_SQL = """, cs AS (SELECT coalesce(category, 'Unspecified') AS category, period, supplier_norm, amount, is_new_supplier FROM spend),
cell AS (SELECT category, period, CAST(count(*) AS BIGINT) AS n_transactions, CAST(count(DISTINCT supplier_norm) AS BIGINT) AS n_suppliers,
  sum(amount) AS total_spend, avg(CASE WHEN is_new_supplier THEN 1.0 ELSE 0.0 END) * 100 AS nr FROM cs GROUP BY 1, 2),
cellh AS (SELECT category, period, sum(s) AS t, sum(s * s) AS ss FROM (
  SELECT category, period, supplier_norm, sum(amount) AS s FROM cs WHERE supplier_norm IS NOT NULL GROUP BY 1, 2, 3) GROUP BY 1, 2),
cells AS (SELECT cell.category, cell.period, n_transactions, n_suppliers, total_spend,
  round_even(total_spend * 100.0 / sum(total_spend) OVER (PARTITION BY cell.period) * 1000, 0) / 1000 AS spend_share_within_period_pct,
  CAST(NULL AS DOUBLE) AS anomaly_rate_pct,
  round_even(nr * 1000, 0) / 1000 AS new_supplier_rate_pct,
  round_even(CASE WHEN t > 0 THEN 10000.0 * ss / (t * t) END * 10, 0) / 10 AS hhi
  FROM cell LEFT JOIN cellh USING (category, period)),
wide AS (SELECT category,
  sum(CASE WHEN period = 'pre_covid' THEN total_spend ELSE 0 END) AS spend_pre_covid,
  sum(CASE WHEN period = 'covid' THEN total_spend ELSE 0 END) AS spend_covid,
  sum(CASE WHEN period = 'post_covid' THEN total_spend ELSE 0 END) AS spend_post_covid,
  CAST(sum(n_transactions) AS BIGINT) AS n_transactions_total FROM cells GROUP BY category),
ranking AS (SELECT CAST(row_number() OVER (ORDER BY pct_change_pre_to_covid DESC NULLS LAST, category ASC) AS INTEGER) AS rank,
  category, spend_pre_covid, spend_covid, spend_post_covid, pct_change_pre_to_covid, pct_change_covid_to_post, n_transactions_total
  FROM (SELECT *, CASE WHEN spend_pre_covid <> 0 THEN (spend_covid - spend_pre_covid) * 100.0 / spend_pre_covid END AS pct_change_pre_to_covid,
     CASE WHEN spend_covid <> 0 THEN (spend_post_covid - spend_covid) * 100.0 / spend_covid END AS pct_change_covid_to_post FROM wide))
"""

CATEGORY_PERIOD_TABLE_SQL = with_panel(_CELLS_SQL + "SELECT * FROM cells")
CATEGORY_SHOCK_RANKING_SQL = with_panel(_CELLS_SQL + "SELECT * FROM ranking")
TOP_SHOCK_CATEGORIES_SQL = with_panel(
    _CELLS_SQL
    + """SELECT CAST(row_number() OVER (ORDER BY pct_change_pre_to_covid DESC, category ASC) AS INTEGER) AS rank,
  category, pct_change_pre_to_covid, spend_pre_covid, spend_covid FROM ranking WHERE pct_change_pre_to_covid IS NOT NULL
  ORDER BY pct_change_pre_to_covid DESC, category ASC LIMIT 15"""
)

RULE_FLAGS_STAR_EXPORT_SQL = with_rules(
    f"SELECT *, {_LABELS} AS period_label, {_SEVERITY} AS rule_flag_severity FROM flagged"
)
