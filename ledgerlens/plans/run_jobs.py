"""Whole-study entry points: one run of every stage, and the rebuild of the
raw tables and panel after late monthly files.

A run walks the stages in dependency order. Each stage is materialised once
(stored Parquet or a reliable checkpoint, see :mod:`ledgerlens.plans.study`),
so every later stage reads a short plan; the driver only loops over stage
names and collects one row count per stage.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import loaders
from ledgerlens.operators.panel import build_panel
from ledgerlens.plans.ingest_jobs import ingest_archive_to_raw
from ledgerlens.session import new_output_path
from ledgerlens.sources import archive
from ledgerlens.sources.tables import read_table


def _stages():
    """(name, job) pairs of the study after the ingest, in dependency order."""
    from ledgerlens.plans import (
        describe_jobs as dj,
        detector_jobs as xj,
        forest_jobs as fj,
        graph_jobs as gj,
        model_jobs as mj,
        risk_jobs as kj,
        rules_jobs as rj,
        star_jobs as sj,
    )

    return [
        ("build_panel", dj.run_build_panel),
        ("data_quality_report", dj.run_data_quality_report),
        ("hhi_by_month", dj.run_hhi_by_month),
        ("shock_summary", dj.run_shock_summary),
        ("apply_audit_rules", rj.run_apply_audit_rules),
        ("category_period_table", rj.run_category_period_table),
        ("isolation_forest_scores", fj.run_isolation_forest_scores),
        ("score_and_explain", fj.run_score_and_explain),
        ("local_outlier_factor_scores", xj.run_local_outlier_factor_scores),
        ("one_class_svm_scores", xj.run_one_class_svm_scores),
        ("autoencoder_scores", xj.run_autoencoder_scores),
        ("detector_agreement", xj.run_detector_agreement),
        ("detection_metrics", xj.run_detection_metrics),
        ("rule_overlap_by_rule_set", mj.run_rule_overlap_by_rule_set),
        ("mann_whitney_by_period", fj.run_mann_whitney_by_period),
        ("threshold_sensitivity", fj.run_threshold_sensitivity),
        ("buyer_supplier_edges", gj.run_buyer_supplier_edges),
        ("network_analysis", kj.run_network_analysis),
        ("supplier_risk_score", kj.run_supplier_risk_score),
        ("write_star_schema", sj.run_write_star_schema),
        ("headline_kpis", sj.run_headline_kpis),
    ]


def full_study_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every stage from the archive to the star schema; one row per stage
    with its output row count and wall-clock seconds.

    The raw tables are written from the archive in ``tables_dir`` first, and all later
    stages read those.
    """
    rows = []

    def timed(name: str, job: Callable[[], DataFrame]) -> None:
        t0 = time.time()
        n = job().count()
        rows.append((name, len(rows) + 1, n, round(time.time() - t0, 3)))

    raw_dir = new_output_path(spark, "study-raw")

    def ingest() -> DataFrame:
        paths = ingest_archive_to_raw(spark, tables_dir, raw_dir)
        return reduce(DataFrame.union, [spark.read.parquet(p).select("file_id", "line_no") for p in paths.values()])

    timed("ingest_archive_to_raw", ingest)
    for name, job in _stages():
        timed(name, lambda job=job: job(spark, raw_dir))
    return spark.createDataFrame(rows, "stage string, step int, n_rows long, seconds double")


def run_full_study_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return full_study_run(spark, tables_dir)


# ---- rebuild after late files ----------------------------------------------------

def _consolidate(files: DataFrame, lines: DataFrame) -> dict:
    return {
        "spend_raw": archive.consolidate_spend_files(files, lines),
        "spend_short_raw": archive.consolidate_positional_files(files, lines),
        "notices_raw": archive.consolidate_notice_files(files, lines),
    }


def rebuild_raw(previous: dict, files: DataFrame, lines: DataFrame, seen_ids: DataFrame) -> dict:
    """Raw tables for all files of ``files`` from the ``previous`` raw tables.

    ``seen_ids`` lists the files the previous tables were built from. Rows of
    files that are no longer selected (a late CSV now preferred to a
    workbook, say) are dropped, rows of still-selected seen files are kept
    as they are, and only the newly selected files are consolidated. The
    selection itself is recomputed over the whole listing, so its choice is
    the same as a fresh run's.
    """
    selected = archive.select_source_files(files).select("file_id")
    new_ids = selected.join(seen_ids, "file_id", "left_anti")
    new_lines = lines.join(new_ids, "file_id", "left_semi")
    fresh = _consolidate(files, new_lines)
    out = {}
    for name, df in fresh.items():
        kept = previous[name].join(selected, "file_id", "left_semi")
        out[name] = kept.unionByName(df.join(new_ids, "file_id", "left_semi"), allowMissingColumns=True)
    return out


def rebuild_after_late_files(spark: SparkSession, tables_dir: str, cutoff_quantile: float = 0.8) -> DataFrame:
    """Simulate a stop: build the raw tables and panel from the files uploaded
    before a cut-off (the ``cutoff_quantile`` of upload times), then rebuild
    them once every file, late months included, has arrived, and compare
    with a fresh run on all files.

    Returns one row per table: rebuilt and fresh row counts and the rows
    found in only one of them (both 0 when the rebuild is right). The panel
    is compared without ``record_id``, which numbers rows and is the same
    only up to row order within equal keys, and with doubles to 9 decimals.
    """
    from ledgerlens.plans.study import store

    files = read_table(spark, tables_dir, "archive_files")
    lines = read_table(spark, tables_dir, "archive_lines")
    cut = files.selectExpr(f"percentile(unix_timestamp(modified_at), {cutoff_quantile}) AS c")
    early_files = files.crossJoin(F.broadcast(cut)).where(F.unix_timestamp("modified_at") <= F.col("c")).drop("c")
    early_lines = lines.join(early_files.select("file_id"), "file_id", "left_semi")

    first = {k: store(spark, v, f"raw_first_{k}") for k, v in _consolidate(early_files, early_lines).items()}
    seen = archive.select_source_files(early_files).select("file_id")
    rebuilt = {k: store(spark, v, f"raw_rebuilt_{k}") for k, v in rebuild_raw(first, files, lines, seen).items()}
    fresh = _consolidate(files, lines)

    def panel_of(raw: dict) -> DataFrame:
        common = loaders.union_sources(
            loaders.load_spend(raw["spend_raw"]),
            loaders.load_short_spend(raw["spend_short_raw"]),
            loaders.load_notices(raw["notices_raw"]),
        )
        panel = build_panel(common).drop("record_id")
        # Group means and deviations are sums whose order follows the input
        # partitioning; rounding to 9 decimals removes last-bit differences.
        return panel.select(*[
            F.round(f.name, 9).alias(f.name) if f.dataType.typeName() == "double" else F.col(f.name)
            for f in panel.schema.fields
        ])

    rebuilt = {**rebuilt, "panel": panel_of(rebuilt)}
    fresh = {**fresh, "panel": panel_of(fresh)}
    parts = []
    for name in ("spend_raw", "spend_short_raw", "notices_raw", "panel"):
        a, b = rebuilt[name], fresh[name].select(*rebuilt[name].columns)
        parts.append(
            spark.createDataFrame(
                [(name, a.count(), b.count(), a.exceptAll(b).count(), b.exceptAll(a).count())],
                "table string, n_rebuilt long, n_fresh long, n_only_rebuilt long, n_only_fresh long",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_rebuild_after_late_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rebuild_after_late_files(spark, tables_dir)
