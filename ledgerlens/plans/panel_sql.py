"""DuckDB statement of the panel, over views named after the raw tables.

It restates the cleaning rules of ``build_panel`` in SQL and serves as an
independent check of the Spark job; each query's check appends its own
``SELECT`` to these common table expressions.
"""

_TRIM = r"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def _trim(x: str) -> str:
    return _TRIM.format(x=x)


def _spend_date(x: str, two_digit: bool) -> str:
    t = _trim(x)
    short = ""
    if two_digit:
        short = (
            f" WHEN regexp_full_match({t}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{2}}') THEN "
            f"CAST(try_strptime(split_part({t}, '/', 1) || '/' || split_part({t}, '/', 2) || '/' || "
            f"CAST(CASE WHEN CAST(split_part({t}, '/', 3) AS INTEGER) <= 68 THEN 2000 ELSE 1900 END "
            f"+ CAST(split_part({t}, '/', 3) AS INTEGER) AS VARCHAR), '%d/%m/%Y') AS TIMESTAMP)"
        )
    return (
        f"CASE WHEN regexp_matches({t}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN "
        f"(CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}( 00:00:00(\\.0)?)?') "
        f"THEN CAST(try_strptime(substr({t}, 1, 10), '%Y-%m-%d') AS TIMESTAMP) END) "
        f"WHEN regexp_full_match({t}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') THEN "
        f"CAST(try_strptime({t}, '%d/%m/%Y') AS TIMESTAMP){short} END"
    )


def _amount(x: str) -> str:
    t = _trim(f"replace(replace(CAST({x} AS VARCHAR), ',', ''), '£', '')")
    return f"CASE WHEN regexp_full_match({t}, '-?\\d+(\\.\\d+)?') THEN CAST({t} AS DOUBLE) END"


_INSTANT = r"(\d{4}-\d{2}-\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})"


def _instant(x: str) -> str:
    t = _trim(x)
    z = f"regexp_extract({t}, '^{_INSTANT}$', 6)"
    frac = f"regexp_extract({t}, '^{_INSTANT}$', 5)"
    off = (
        f"(CASE WHEN {z} = 'Z' THEN 0 ELSE (CASE WHEN substr({z}, 1, 1) = '-' THEN -1 ELSE 1 END) * "
        f"(CAST(substr({z}, 2, 2) AS INTEGER) * 60 + CAST(substr({z}, 5, 2) AS INTEGER)) END)"
    )
    return (
        f"CASE WHEN regexp_full_match({t}, '{_INSTANT}') AND try_strptime(substr({t}, 1, 10), '%Y-%m-%d') IS NOT NULL THEN "
        f"CAST(try_strptime(substr({t}, 1, 10), '%Y-%m-%d') AS TIMESTAMP) "
        f"+ to_microseconds(CAST(round((CAST(substr({t}, 12, 2) AS INTEGER) * 3600 + CAST(substr({t}, 15, 2) AS INTEGER) * 60 "
        f"+ CAST(substr({t}, 18, 2) || CASE WHEN {frac} = '' THEN '' ELSE {frac} END AS DECIMAL(18,6)) - {off} * 60) * 1000000) AS BIGINT)) END"
    )


HEALTH_PATTERN = (
    "(?i)(nhs|health|hospital|clinical|ambulance|blood|commissioning support|"
    "clinical commissioning|integrated care board|hospice|primary care|care trust)"
)

COMMON_CTE = f"""
spend_c AS (
  SELECT _dataset_source AS source,
         coalesce(nullif({_trim('entity')}, ''), upper(_dataset_source)) AS entity,
         upper(nullif({_trim('supplier')}, '')) AS supplier,
         {_spend_date('date', False)} AS date,
         {_amount('amount')} AS amount,
         expense_type AS category, expense_area AS sub_category,
         'trust_spend' AS record_type, transaction_number AS transaction_id,
         nullif({_trim('supplier')}, '') AS _sup
  FROM spend_raw
),
short_c AS (
  SELECT _dataset_source AS source, 'WESTSHIRE COUNCIL' AS entity,
         upper(nullif({_trim('supplier')}, '')) AS supplier,
         {_spend_date('date', True)} AS date,
         {_amount('amount')} AS amount,
         expense_type AS category, expense_area AS sub_category,
         'trust_spend' AS record_type, CAST(NULL AS VARCHAR) AS transaction_id
  FROM spend_short_raw
),
notice_c AS (
  SELECT 'NOTICES' AS source, {_trim('buyer_name')} AS entity, CAST(NULL AS VARCHAR) AS supplier,
         {_instant('date')} AS date,
         CAST(tender_value_amount AS DOUBLE) AS amount,
         tender_procurementMethod AS category, tender_mainProcurementCategory AS sub_category,
         'contract_notice' AS record_type, tender_id AS transaction_id
  FROM notices_raw
  WHERE _source_file LIKE '%/main.csv'
    AND regexp_matches(concat_ws(' ', buyer_name, tender_title, tender_description), '{HEALTH_PATTERN}')
),
common AS (
  SELECT source, entity, supplier, date, amount, category, sub_category, record_type, transaction_id
  FROM spend_c
  WHERE date IS NOT NULL AND amount IS NOT NULL AND supplier IS NOT NULL
    AND NOT regexp_matches(lower(_sup), '^(supplier$|expense)')
  UNION ALL
  SELECT * FROM short_c WHERE date IS NOT NULL AND amount IS NOT NULL AND supplier IS NOT NULL
  UNION ALL
  SELECT * FROM notice_c WHERE date IS NOT NULL AND entity IS NOT NULL AND amount > 0
)"""

PANEL_CTE = COMMON_CTE + r""",
p1 AS (
  SELECT *,
    regexp_replace(regexp_replace(regexp_replace(
        regexp_replace(upper(supplier), '^\s+|\s+$', '', 'g'),
        '[^A-Z0-9& ]', '', 'g'), '\s+(LTD|LIMITED|PLC|LLP|INC)$', ''), '\s+', ' ', 'g') AS supplier_norm,
    regexp_replace(upper(entity), '^\s+|\s+$', '', 'g') AS entity_norm,
    CASE WHEN CAST(date AS DATE) <= DATE '2020-03-22' THEN 'pre_covid'
         WHEN CAST(date AS DATE) <= DATE '2022-02-23' THEN 'covid'
         ELSE 'post_covid' END AS period
  FROM common
  WHERE CAST(date AS DATE) BETWEEN DATE '2019-01-01' AND DATE '2024-12-31'
    AND amount > 0
    AND ((record_type = 'trust_spend' AND amount <= 5e7)
      OR (record_type = 'contract_notice' AND amount <= 2e9))
),
p1r AS (
  SELECT *, row_number() OVER (ORDER BY entity_norm ASC NULLS LAST, supplier_norm ASC NULLS LAST,
        date ASC NULLS FIRST, transaction_id ASC NULLS FIRST, amount ASC NULLS FIRST, source ASC NULLS FIRST,
        entity ASC NULLS FIRST, supplier ASC NULLS FIRST, category ASC NULLS FIRST,
        sub_category ASC NULLS FIRST, record_type ASC NULLS FIRST) - 1 AS record_id
  FROM p1
),
p2 AS (
  SELECT *,
    row_number() OVER w_pair AS supplier_txn_seq,
    lag(date) OVER w_pair AS _prev_date,
    coalesce(sum(CASE WHEN record_type = 'trust_spend' THEN 1 ELSE 0 END) OVER (w_pair ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS _spend_before
  FROM p1r
  WINDOW w_pair AS (PARTITION BY entity_norm, supplier_norm ORDER BY record_id)
),
panel AS (
  SELECT CAST(record_id AS BIGINT) AS record_id, source, entity, supplier, date, amount, category, sub_category,
    record_type, transaction_id, supplier_norm, entity_norm, period,
    (record_type = 'trust_spend' AND _spend_before = 0 AND date > TIMESTAMP '2019-07-01 00:00:00') AS is_new_supplier,
    ln(1 + amount) AS log_amount,
    CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
    strftime(date, '%Y-%m') AS year_month, CAST(isodow(date) - 1 AS INTEGER) AS day_of_week,
    CAST(floor(epoch_us(date - _prev_date) / 86400000000.0) AS DOUBLE) AS days_since_last_txn,
    CAST(supplier_txn_seq AS BIGINT) AS supplier_txn_seq,
    (ln(1 + amount) - avg(ln(1 + amount)) OVER (PARTITION BY source, category))
      / (coalesce(stddev_pop(ln(1 + amount)) OVER (PARTITION BY source, category), 0) + 1e-9) AS amount_zscore_category
  FROM p2
),
spend AS (SELECT * FROM panel WHERE record_type = 'trust_spend')"""


def with_panel(select_sql: str) -> str:
    """A complete statement: the panel expressions followed by ``select_sql``."""
    return "WITH " + PANEL_CTE + "\n" + select_sql


BUILD_PANEL_SQL = with_panel("SELECT * FROM panel")
