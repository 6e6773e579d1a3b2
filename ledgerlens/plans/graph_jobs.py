"""Jobs over the buyer-supplier graph and the supplier co-occurrence graph.

``*_SQL`` constants state the same results in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import graph
from ledgerlens.plans.panel_sql import with_panel
from ledgerlens.plans.study import Study, store


def edges(s: Study) -> DataFrame:
    return s.stage("bs_edges", lambda: store(s.spark, graph.buyer_supplier_edges(s.panel(), s.cfg.min_edge_txns), "bs_edges"))


def nodes(s: Study) -> DataFrame:
    return s.stage("bs_nodes", lambda: store(s.spark, graph.degree_metrics(edges(s)), "bs_nodes"))


def hubs(s: Study) -> DataFrame:
    return s.stage("hubs", lambda: graph.flag_hubs(nodes(s), s.cfg.hub_percentile))


def cooc(s: Study) -> DataFrame:
    return s.stage("cooc", lambda: store(s.spark, graph.cooccurrence_edges(s.panel(), s.cfg.max_pool), "cooc_edges"))


def run_buyer_supplier_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return edges(Study.of(spark, tables_dir))


def run_degree_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nodes(Study.of(spark, tables_dir))


def run_flag_hubs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hubs(Study.of(spark, tables_dir))


def run_cooccurrence_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cooc(Study.of(spark, tables_dir))


_GRAPH_SQL = """, edges AS (SELECT entity_norm, supplier_norm, CAST(count(*) AS BIGINT) AS weight, sum(amount) AS total_amount
  FROM spend WHERE supplier_norm IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2),
ends AS (SELECT 'entity' AS node_type, entity_norm AS node, weight, total_amount FROM edges
  UNION ALL SELECT 'supplier', supplier_norm, weight, total_amount FROM edges),
nodes0 AS (SELECT node_type, node, CAST(count(*) AS BIGINT) AS degree, CAST(sum(weight) AS BIGINT) AS weighted_degree_n_transactions,
  sum(total_amount) AS total_amount FROM ends GROUP BY 1, 2),
nodes AS (SELECT node_type, node, degree,
  CASE WHEN (SELECT count(*) FROM nodes0) > 1 THEN degree * 1.0 / ((SELECT count(*) FROM nodes0) - 1) END AS degree_centrality,
  weighted_degree_n_transactions, total_amount FROM nodes0),
sup AS (SELECT * FROM nodes WHERE node_type = 'supplier'),
hcut AS (SELECT quantile_cont(weighted_degree_n_transactions, 0.95) AS c FROM sup),
hubs AS (SELECT node, degree >= 2 AS is_multi_trust_supplier,
  coalesce(weighted_degree_n_transactions >= (SELECT c FROM hcut), false) AS is_high_volume_supplier,
  degree >= 2 OR coalesce(weighted_degree_n_transactions >= (SELECT c FROM hcut), false) AS is_hub_supplier FROM sup),
members AS (SELECT DISTINCT entity_norm, category, year_month, supplier_norm FROM spend
  WHERE supplier_norm IS NOT NULL AND category IS NOT NULL),
pools AS (SELECT entity_norm, category, year_month FROM members GROUP BY 1, 2, 3 HAVING count(*) BETWEEN 2 AND 40),
kept AS (SELECT m.* FROM members m JOIN pools USING (entity_norm, category, year_month)),
cooc AS (SELECT a.supplier_norm AS supplier_a, b.supplier_norm AS supplier_b, CAST(count(*) AS BIGINT) AS weight
  FROM kept a JOIN kept b USING (entity_norm, category, year_month) WHERE a.supplier_norm < b.supplier_norm GROUP BY 1, 2)
"""

BUYER_SUPPLIER_EDGES_SQL = with_panel(_GRAPH_SQL + "SELECT * FROM edges")
DEGREE_METRICS_SQL = with_panel(_GRAPH_SQL + "SELECT * FROM nodes")
FLAG_HUBS_SQL = with_panel(_GRAPH_SQL + "SELECT * FROM hubs")
COOCCURRENCE_EDGES_SQL = with_panel(_GRAPH_SQL + "SELECT * FROM cooc")
