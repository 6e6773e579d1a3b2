"""Buyer-supplier and supplier co-occurrence graphs as vertex and edge DataFrames.

Nodes are keyed by (node_type, node), so a buyer and a supplier with the same
name stay two nodes. Iterative algorithms (betweenness, communities) advance
by joins and aggregates per round, and store the state every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import round_dp, seeded_uniform
from ledgerlens.operators.ordering import exact_quantile_value, sequence_within
from ledgerlens.schema import SPEND
from ledgerlens.session import store_new

# Searches that share a row per node in betweenness.
SEARCHES = 32


def buyer_supplier_edges(panel: DataFrame, min_txns: int = 2) -> DataFrame:
    """One edge per (buyer, supplier) pair with at least ``min_txns`` spend rows."""
    rows = panel.where((F.col("record_type") == SPEND) & F.col("supplier_norm").isNotNull())
    return (
        rows.groupBy("entity_norm", "supplier_norm")
        .agg(F.count(F.lit(1)).alias("weight"), F.sum("amount").alias("total_amount"))
        .where(F.col("weight") >= min_txns)
    )


def degree_metrics(edges: DataFrame) -> DataFrame:
    """Degree, degree centrality, weighted degree and amount per node."""
    ends = edges.select(
        F.explode(
            F.array(
                F.struct(F.lit("entity").alias("node_type"), F.col("entity_norm").alias("node")),
                F.struct(F.lit("supplier").alias("node_type"), F.col("supplier_norm").alias("node")),
            )
        ).alias("e"),
        "weight",
        "total_amount",
    ).select("e.node_type", "e.node", "weight", "total_amount")
    nodes = ends.groupBy("node_type", "node").agg(
        F.count(F.lit(1)).alias("degree"),
        F.sum("weight").alias("weighted_degree_n_transactions"),
        F.sum("total_amount").alias("total_amount"),
    )
    n_nodes = nodes.agg(F.count(F.lit(1)).alias("_N"))
    return nodes.crossJoin(F.broadcast(n_nodes)).select(
        "node_type",
        "node",
        "degree",
        F.when(F.col("_N") > 1, F.col("degree") / (F.col("_N") - 1).cast("double")).alias("degree_centrality"),
        F.col("weighted_degree_n_transactions").cast("long"),
        "total_amount",
    )


def flag_hubs(nodes: DataFrame, p: float = 95.0) -> DataFrame:
    """Hub suppliers: paid by two or more buyers, or at or above the ``p``-th
    percentile of supplier payment counts."""
    sup = nodes.where(F.col("node_type") == "supplier")
    cut = exact_quantile_value(sup, "weighted_degree_n_transactions", p / 100.0)
    multi = F.col("degree") >= 2
    high = F.lit(False) if cut is None else F.col("weighted_degree_n_transactions") >= F.lit(float(cut))
    return sup.select(
        "node",
        multi.alias("is_multi_trust_supplier"),
        high.alias("is_high_volume_supplier"),
        (multi | high).alias("is_hub_supplier"),
    )


def cooccurrence_edges(panel: DataFrame, max_pool: int = 40, min_pool: int = 2) -> DataFrame:
    """Supplier pairs weighted by the number of (buyer, category, month) pools
    containing both. Pools larger than ``max_pool`` are dropped entirely, so
    the self-join emits at most ``max_pool * (max_pool - 1) / 2`` pairs per pool."""
    rows = panel.where(
        (F.col("record_type") == SPEND) & F.col("supplier_norm").isNotNull() & F.col("category").isNotNull()
    )
    members = rows.select("entity_norm", "category", "year_month", "supplier_norm").distinct()
    pool_keys = ["entity_norm", "category", "year_month"]
    sizes = members.groupBy(*pool_keys).agg(F.count(F.lit(1)).alias("_size"))
    kept = members.join(
        sizes.where(F.col("_size").between(min_pool, max_pool)), pool_keys, "left_semi"
    ).withColumn("_pool", F.xxhash64(*pool_keys))
    a = kept.select(*pool_keys, F.col("supplier_norm").alias("supplier_a"))
    b = kept.select(*pool_keys, F.col("supplier_norm").alias("supplier_b"))
    pairs = a.join(b, pool_keys).where(F.col("supplier_a") < F.col("supplier_b"))
    return pairs.groupBy("supplier_a", "supplier_b").agg(F.count(F.lit(1)).alias("weight"))


def modularity(edges: DataFrame, communities: DataFrame, a: str = "supplier_a", b: str = "supplier_b") -> DataFrame:
    """``Q = sum_c (w_c / m - (d_c / 2m)^2)`` of a partition of a weighted graph.

    ``communities`` holds ``node`` and ``community_id``; ``w_c`` is the weight
    inside community ``c``, ``d_c`` its total degree, ``m`` the total weight.
    """
    comm = communities.select("node", "community_id")
    e = (
        edges.select(F.col(a).alias("_a"), F.col(b).alias("_b"), F.col("weight").cast("double").alias("w"))
        .join(comm.select(F.col("node").alias("_a"), F.col("community_id").alias("_ca")), "_a")
        .join(comm.select(F.col("node").alias("_b"), F.col("community_id").alias("_cb")), "_b")
    )
    inside = e.where(F.col("_ca") == F.col("_cb")).groupBy(F.col("_ca").alias("community_id")).agg(
        F.sum("w").alias("w_c")
    )
    deg = e.select(F.col("_ca").alias("community_id"), "w").unionByName(
        e.select(F.col("_cb").alias("community_id"), "w")
    ).groupBy("community_id").agg(F.sum("w").alias("d_c"))
    m = edges.agg(F.sum(F.col("weight").cast("double")).alias("m"))
    per = deg.join(inside, "community_id", "left").crossJoin(F.broadcast(m))
    return per.agg(
        F.sum(F.coalesce(F.col("w_c"), F.lit(0.0)) / F.col("m") - F.pow(F.col("d_c") / (2 * F.col("m")), 2)).alias(
            "modularity"
        ),
        F.count(F.lit(1)).alias("n_communities"),
    )


def detect_communities(edges: DataFrame, a: str = "supplier_a", b: str = "supplier_b") -> DataFrame:
    """Greedy modularity communities by parallel agglomeration.

    The state is the node-to-community map. Every round the contracted
    graph is rebuilt from the edges and each community names the neighbour
    with the largest positive gain ``dQ = w_ab / m - d_a d_b / (2 m^2)`` (ties
    by hash). Where two name each other they merge. Others that name the
    same community join it in order of gain, as long as each still gains
    against all that come before it, so modularity rises in every round. The map is
    stored every round; the work ends when no merge gains. Ids count
    from 0 by falling size (ties by the smallest member). No edges gives an
    empty table.
    """
    e = store_new(
        edges.select(F.col(a).alias("u"), F.col(b).alias("v"), F.col("weight").cast("double").alias("w")), "community-edges"
    )
    spark = edges.sparkSession
    m = e.agg(F.sum("w")).first()[0]
    schema = "node string, community_id int, community_size long"
    if not m:
        return spark.createDataFrame([], schema)
    nodes = e.select(F.col("u").alias("node")).union(e.select(F.col("v").alias("node"))).distinct()
    members = store_new(nodes.withColumn("c", F.col("node")), "community-members")
    while True:
        lab = e.join(members.select(F.col("node").alias("u"), F.col("c").alias("cu")), "u").join(
            members.select(F.col("node").alias("v"), F.col("c").alias("cv")), "v"
        )
        deg = lab.select(F.col("cu").alias("c"), "w").union(lab.select(F.col("cv").alias("c"), "w")).groupBy("c").agg(
            F.sum("w").alias("d")
        )
        cedges = lab.where(F.col("cu") != F.col("cv")).groupBy(
            F.least("cu", "cv").alias("a"), F.greatest("cu", "cv").alias("b")
        ).agg(F.sum("w").alias("w"))
        g = cedges.join(deg.select(F.col("c").alias("a"), F.col("d").alias("da")), "a").join(
            deg.select(F.col("c").alias("b"), F.col("d").alias("db")), "b"
        ).withColumn("dq", F.col("w") / m - F.col("da") * F.col("db") / (2 * m * m)).where(F.col("dq") > 0)
        both = g.select(F.col("a").alias("c"), F.col("b").alias("o"), "dq").union(
            g.select(F.col("b").alias("c"), F.col("a").alias("o"), "dq")
        )
        best = both.groupBy("c").agg(
            F.max(F.struct("dq", (F.lit(0) - F.xxhash64("o")).alias("h"), "o")).alias("best")
        ).select("c", "best.o", "best.dq")
        best = store_new(best, "community-choices")
        # Mutual pairs: the smaller id takes in the other one, and whoever else named it.
        named = best.select(F.col("o").alias("c"), F.col("c").alias("o"))
        roots = best.join(named, ["c", "o"], "left_semi").where(F.col("c") < F.col("o"))
        partner = roots.select(F.col("o").alias("c"), F.col("c").alias("root"), F.lit(0).alias("later"))
        others = best.join(roots.select(F.col("c").alias("o"), F.col("o").alias("partner")), "o").where(
            F.col("c") != F.col("partner")
        ).select("c", F.col("o").alias("root"), F.lit(1).alias("later"))
        joining = partner.union(others).join(best.select("c", "dq"), "c").join(deg, "c")
        before = Window.partitionBy("root").orderBy("later", F.desc("dq"), "c").rowsBetween(Window.unboundedPreceding, -1)
        joins = store_new(
            joining.withColumn("_ahead", F.coalesce(F.sum("d").over(before), F.lit(0.0)))
            .where(F.col("dq") - F.col("d") * F.col("_ahead") / (2 * m * m) > 0)
            .select("c", "root"),
            "community-merges",
        )
        if joins.isEmpty():
            break
        moved = members.join(joins, "c", "left").select("node", F.coalesce("root", "c").alias("c"))
        members = store_new(moved, "community-members")
    sizes = members.groupBy("c").agg(F.count(F.lit(1)).alias("community_size"), F.min("node").alias("_first"))
    ids = sequence_within(sizes, [], [F.desc("community_size"), F.asc("_first")]).select(
        "c", "community_size", F.col("_row_index").cast("int").alias("community_id")
    )
    return members.join(ids, "c").select("node", "community_id", "community_size")


def betweenness(edges: DataFrame, k: int = 1000, seed: int = 42,
                u: str = "entity_norm", v: str = "supplier_norm") -> DataFrame:
    """Approximate betweenness of the bipartite buyer-supplier graph (Brandes).

    ``min(k, n)`` sources are chosen by a seeded hash and searched breadth first,
    ``SEARCHES`` of them in one row per node: a column each for the number of
    shortest paths, and a bit each for whether the node was reached before. So an
    edge is followed once for all searches of a row. A backward pass per level adds
    up the dependencies. Every level is stored. Values are scaled by
    ``n / (k (n - 1) (n - 2))``.
    """
    ends = edges.select(
        F.concat(F.lit("entity:"), F.col(u)).alias("x"), F.concat(F.lit("supplier:"), F.col(v)).alias("y")
    ).distinct()
    adj = store_new(ends.union(ends.select(F.col("y").alias("x"), F.col("x").alias("y"))), "graph-edges")
    nodes = adj.select("x").distinct()
    n = nodes.count()
    if n == 0:
        return edges.sparkSession.createDataFrame([], "node_type string, node string, betweenness double")
    sources = nodes.withColumn("_u", seeded_uniform(seed, "betweenness", F.col("x"))).orderBy("_u", "x").limit(k)
    numbered = sources.withColumn("i", F.row_number().over(Window.orderBy("_u", "x")) - 1)  # at most k rows
    paths = [f"s{i}" for i in range(SEARCHES)]
    bits = sum((F.when(F.col(s) > 0, F.lit(1 << i)).otherwise(F.lit(0)) for i, s in enumerate(paths)), F.lit(0).cast("long"))

    def along_edges(level: DataFrame) -> DataFrame:
        """Sums over the neighbours of each node."""
        return level.join(adj, "x").groupBy(F.col("y").alias("x"), "batch").agg(*[F.sum(s).alias(s) for s in paths])

    start = numbered.select(
        "x", F.floor(F.col("i") / SEARCHES).alias("batch"),
        *[F.when(F.col("i") % SEARCHES == i, 1.0).otherwise(0.0).alias(s) for i, s in enumerate(paths)],
    )
    levels = [store_new(start, "search-level")]
    reached = levels[0].select("x", "batch", bits.alias("bits"))
    while True:
        found = along_edges(levels[-1]).join(reached, ["x", "batch"], "left")
        before = lambda i: F.coalesce("bits", F.lit(0)).bitwiseAND(F.lit(1 << i)) != 0
        new = found.select("x", "batch", *[F.when(before(i), 0.0).otherwise(F.col(s)).alias(s) for i, s in enumerate(paths)])
        level = store_new(new.where(bits != 0), "search-level")
        if level.isEmpty():
            break
        levels.append(level)
        both = reached.union(level.select("x", "batch", bits.alias("bits")))
        reached = store_new(both.groupBy("x", "batch").agg(F.bit_or("bits").alias("bits")), "search-reached")

    # From the last level back: how much of the paths beyond a node depends on it.
    below, parts = None, []
    for level in reversed(levels[1:]):
        if below is None:
            owed = level.select("x", "batch", *[F.when(F.col(s) > 0, 1 / F.col(s)).otherwise(0.0).alias(s) for s in paths])
        else:
            sums = below.select("x", "batch", *[F.col(s).alias(f"d{s}") for s in paths])
            part = lambda s: F.col(s) * F.coalesce(f"d{s}", F.lit(0.0))
            depends = store_new(level.join(sums, ["x", "batch"], "left").select("x", "batch", *paths, *[part(s).alias(f"d{s}") for s in paths]), "search-depends")
            parts.append(depends.select("x", sum((F.col(f"d{s}") for s in paths), F.lit(0.0)).alias("b")))
            owed = depends.select("x", "batch", *[F.when(F.col(s) > 0, (1 + F.col(f"d{s}")) / F.col(s)).otherwise(0.0).alias(s) for s in paths])
        below = along_edges(owed)
    total = nodes.withColumn("b", F.lit(0.0))
    for part in parts:
        total = total.union(part)
    scale = (n / min(k, n)) / ((n - 1) * (n - 2)) if n > 2 else 0.0
    return total.groupBy("x").agg(F.sum("b").alias("b")).select(
        F.split_part(F.col("x"), F.lit(":"), F.lit(1)).alias("node_type"),
        F.expr("substring(x, instr(x, ':') + 1)").alias("node"),
        (F.col("b") * F.lit(scale)).alias("betweenness"),
    )


def member_anomaly_rates(scored: DataFrame, supplier_key: str = "supplier_norm") -> DataFrame:
    """Mean anomaly flag per supplier over scored rows."""
    return scored.where(F.col(supplier_key).isNotNull()).groupBy(F.col(supplier_key).alias("node")).agg(
        F.avg(F.col("is_anomaly").cast("double")).alias("anomaly_rate")
    )


def community_anomaly_ranking(communities: DataFrame, rates: DataFrame, min_size: int = 3, k: int = 15) -> DataFrame:
    """Communities of at least ``min_size`` matched suppliers ranked by mean member
    anomaly rate (%, 3 dp); the top ``k``."""
    matched = communities.join(rates, "node")
    per = matched.groupBy("community_id").agg(
        F.count(F.lit(1)).alias("n_matched_suppliers"),
        (F.avg("anomaly_rate") * 100).alias("_rate"),
    ).where(F.col("n_matched_suppliers") >= min_size)
    order = [F.desc("_rate"), F.asc("community_id")]
    top = per.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "community_id", "n_matched_suppliers", round_dp("_rate", 3).alias("mean_anomaly_rate_pct"),
    )
