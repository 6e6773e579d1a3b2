"""Jobs describing the panel: quality, distributions, rates, concentration, series.

Each ``run_*`` function takes a Spark session and the folder of raw tables
and returns the result DataFrame. The ``*_SQL`` constants state the same
results in DuckDB SQL over views named after the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import concentration, describe, panel as panel_ops
from ledgerlens.operators import timeseries
from ledgerlens.plans.panel_sql import BUILD_PANEL_SQL, with_panel
from ledgerlens.plans.study import Study


def run_build_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the raw tables into the stored transaction panel."""
    return Study.of(spark, tables_dir).panel()


def run_retention_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows kept by panel cleaning, overall, per source and per period."""
    s = Study.of(spark, tables_dir)
    return panel_ops.retention_summary(s.common(), s.panel())


def run_assign_period_open(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open-ended period label of every panel row (default covid bounds)."""
    return panel_ops.assign_period_open(Study.of(spark, tables_dir).panel())


def run_data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return describe.data_quality_report(Study.of(spark, tables_dir).panel())


def run_spend_distribution_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return describe.spend_distribution(Study.of(spark, tables_dir).panel(), "period")


def run_new_supplier_rate_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return describe.new_supplier_rate_by_month(Study.of(spark, tables_dir).panel())


def run_new_supplier_rate_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    monthly = describe.new_supplier_rate_by_month(Study.of(spark, tables_dir).panel())
    return describe.new_supplier_rate_by_period(monthly)


def run_hhi_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return concentration.hhi_by_month(Study.of(spark, tables_dir).panel())


def run_hhi_by_period_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return concentration.hhi_by_period_source(Study.of(spark, tables_dir).panel())


def run_top_suppliers_by_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return describe.top_suppliers_by_spend(Study.of(spark, tables_dir).panel(), k=10)


def run_monthly_spend_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.monthly_series(Study.of(spark, tables_dir).panel(), ["source"])


def _all_series(s: Study) -> DataFrame:
    series = timeseries.monthly_series(s.panel(), ["source"])
    return series.where(F.col("source") == "ALL")


def run_stl_decompose(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Robust STL of every source's monthly spend series and of the total."""
    s = Study.of(spark, tables_dir)
    return timeseries.stl_decompose(timeseries.monthly_series(s.panel(), ["source"]), ["source"])


def run_shock_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Study.of(spark, tables_dir)
    series = _all_series(s).drop("source")
    decomposition = timeseries.stl_decompose(_all_series(s), ["source"]).drop("source")
    return timeseries.shock_summary(series, decomposition, s.cfg)


def run_bootstrap_shock_ci(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Study.of(spark, tables_dir)
    return timeseries.bootstrap_shock_ci(_all_series(s).drop("source"), s.cfg)


ASSIGN_PERIOD_OPEN_SQL = with_panel(
    """SELECT record_id, CASE WHEN CAST(date AS DATE) < DATE '2020-03-23' THEN 'pre_covid'
       WHEN CAST(date AS DATE) > DATE '2022-02-23' THEN 'post_covid' ELSE 'covid' END AS period_open
FROM panel"""
)

RETENTION_SUMMARY_SQL = with_panel(
    """, b AS (SELECT source, count(*) AS n_before FROM common GROUP BY source),
a AS (SELECT source, count(*) AS n_after FROM panel GROUP BY source)
SELECT 'total' AS grouping, CAST(NULL AS VARCHAR) AS group_value, CAST((SELECT count(*) FROM common) AS BIGINT) AS n_before,
  CAST((SELECT count(*) FROM panel) AS BIGINT) AS n_after,
  round_even((SELECT count(*) FROM panel) * 100.0 / (SELECT count(*) FROM common) * 100, 0) / 100 AS pct_kept
UNION ALL
SELECT 'source', b.source, CAST(n_before AS BIGINT), CAST(coalesce(n_after, 0) AS BIGINT),
  round_even(coalesce(n_after, 0) * 100.0 / n_before * 100, 0) / 100
FROM b LEFT JOIN a USING (source)
UNION ALL
SELECT 'period', period, CAST(NULL AS BIGINT), CAST(count(*) AS BIGINT), CAST(NULL AS DOUBLE) FROM panel GROUP BY period"""
)

DATA_QUALITY_REPORT_SQL = with_panel(
    """SELECT source, CAST(count(*) AS BIGINT) AS n_rows, min(date) AS date_min, max(date) AS date_max,
  avg(CASE WHEN supplier IS NULL THEN 1.0 ELSE 0.0 END) * 100 AS pct_null_supplier,
  avg(CASE WHEN category IS NULL THEN 1.0 ELSE 0.0 END) * 100 AS pct_null_category,
  quantile_cont(amount, 0.5) AS median_amount, sum(amount) AS total_spend
FROM panel GROUP BY source"""
)

SPEND_DISTRIBUTION_BY_PERIOD_SQL = with_panel(
    """SELECT period, CAST(count(*) AS BIGINT) AS n, avg(amount) AS mean, stddev_samp(amount) AS sd, min(amount) AS min,
  quantile_cont(amount, 0.5) AS p50, quantile_cont(amount, 0.9) AS p90, quantile_cont(amount, 0.99) AS p99, max(amount) AS max
FROM spend GROUP BY period"""
)

_MONTHLY_SQL = """, m AS (
  SELECT year_month, CAST(count(*) AS BIGINT) AS n_transactions,
    CAST(sum(CASE WHEN is_new_supplier THEN 1 ELSE 0 END) AS BIGINT) AS n_new_supplier_txns
  FROM spend GROUP BY year_month),
pc AS (SELECT year_month, period, count(*) AS c FROM spend GROUP BY year_month, period),
pm AS (SELECT year_month, period FROM (
  SELECT *, row_number() OVER (PARTITION BY year_month ORDER BY c DESC, period ASC) AS rn FROM pc) WHERE rn = 1),
monthly AS (
  SELECT m.year_month, n_transactions, n_new_supplier_txns,
    n_new_supplier_txns * 100.0 / n_transactions AS new_supplier_rate_pct, pm.period
  FROM m JOIN pm USING (year_month))
"""

NEW_SUPPLIER_RATE_BY_MONTH_SQL = with_panel(_MONTHLY_SQL + "SELECT * FROM monthly")

NEW_SUPPLIER_RATE_BY_PERIOD_SQL = with_panel(
    _MONTHLY_SQL
    + """SELECT period, CAST(count(*) AS BIGINT) AS n_months, avg(new_supplier_rate_pct) AS mean_monthly_rate_pct,
  sum(n_new_supplier_txns) * 100.0 / sum(n_transactions) AS weighted_rate_pct FROM monthly GROUP BY period"""
)


def _hhi_sql(keys: str) -> str:
    return f"""SELECT {keys}, CASE WHEN sum(s) > 0 THEN 10000.0 * sum(s * s) / (sum(s) * sum(s)) END AS hhi,
  CAST(count(*) AS BIGINT) AS n_suppliers, sum(s) AS total_spend
FROM (SELECT {keys}, supplier_norm, sum(amount) AS s FROM spend WHERE supplier_norm IS NOT NULL
      GROUP BY {keys}, supplier_norm) GROUP BY {keys}"""


HHI_BY_MONTH_SQL = with_panel(
    "SELECT year_month, period, source, hhi, n_suppliers, total_spend FROM ("
    + _hhi_sql("year_month, period, source")
    + ") UNION ALL SELECT year_month, period, 'ALL', hhi, n_suppliers, total_spend FROM ("
    + _hhi_sql("year_month, period")
    + ")"
)

HHI_BY_PERIOD_SOURCE_SQL = with_panel(_hhi_sql("period, source"))

TOP_SUPPLIERS_BY_SPEND_SQL = with_panel(
    """SELECT CAST(row_number() OVER (ORDER BY total_spend DESC, supplier_norm ASC) AS INTEGER) AS rank,
  supplier_norm, total_spend, n_transactions FROM (
  SELECT supplier_norm, sum(amount) AS total_spend, CAST(count(*) AS BIGINT) AS n_transactions
  FROM spend WHERE supplier_norm IS NOT NULL GROUP BY supplier_norm)
ORDER BY total_spend DESC, supplier_norm ASC LIMIT 10"""
)

_SERIES_SQL = """, sm AS (
  SELECT source, CAST(date_trunc('month', date) AS DATE) AS month, sum(amount) AS value, count(*) AS n
  FROM spend GROUP BY 1, 2),
sa AS (SELECT * FROM sm UNION ALL SELECT 'ALL', month, sum(value), sum(n) FROM sm GROUP BY month),
rg AS (SELECT source, min(month) AS lo, max(month) AS hi FROM sa GROUP BY source),
cal AS (SELECT source, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM rg),
series AS (
  SELECT cal.source, cal.month, coalesce(sa.value, 0.0) AS value, CAST(coalesce(sa.n, 0) AS BIGINT) AS n_transactions
  FROM cal LEFT JOIN sa USING (source, month))
"""

MONTHLY_SPEND_SERIES_SQL = with_panel(_SERIES_SQL + "SELECT * FROM series")

__all__ = ["BUILD_PANEL_SQL"]
