"""Stage results of one study run, computed once per session and reused.

A :class:`Study` binds a Spark session, a folder of raw tables and the study
parameters. Each stage is built on first use; stages that later stages reuse
are stored (Parquet in the output folder, or a reliable checkpoint), which
cuts their lineage and keeps every later plan short.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT, StudyConfig
from ledgerlens.operators import loaders, panel as panel_ops
from ledgerlens.schema import PANEL_COLUMNS, PANEL_SCHEMA
from ledgerlens.session import new_output_path
from ledgerlens.sources.tables import read_table

_LOCK = threading.Lock()
_STUDIES: dict = {}


class Study:
    """Lazily built, cached stages of the audit study over one table folder."""

    def __init__(self, spark: SparkSession, tables_dir: str, cfg: StudyConfig = DEFAULT):
        self.spark = spark
        self.tables_dir = tables_dir.rstrip("/")
        self.cfg = cfg
        self._stages: dict = {}
        self._lock = threading.RLock()

    @classmethod
    def of(cls, spark: SparkSession, tables_dir: str, cfg: StudyConfig = DEFAULT) -> "Study":
        key = (spark.sparkContext.applicationId, tables_dir.rstrip("/"), cfg)
        with _LOCK:
            study = _STUDIES.get(key)
            if study is None:
                study = _STUDIES[key] = cls(spark, tables_dir, cfg)
            return study

    def stage(self, name: str, build):
        with self._lock:
            if name not in self._stages:
                self._stages[name] = build()
            return self._stages[name]

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    # ---- common rows and panel -------------------------------------------------
    def spend_common(self) -> DataFrame:
        return loaders.load_spend(self.table("spend_raw"))

    def short_common(self) -> DataFrame:
        return loaders.load_short_spend(self.table("spend_short_raw"))

    def notice_common(self) -> DataFrame:
        return loaders.load_notices(self.table("notices_raw"))

    def common(self) -> DataFrame:
        return loaders.union_sources(self.spend_common(), self.short_common(), self.notice_common())

    def panel_path(self) -> str:
        return self.stage("panel_path", self._write_panel)

    def _write_panel(self) -> str:
        built = panel_ops.build_panel(self.common(), self.cfg)
        path = new_output_path(self.spark, "panel")
        built.write.partitionBy("record_type", "period").parquet(path)
        return path

    def panel(self) -> DataFrame:
        """The stored panel, read back with its explicit schema and column order."""
        path = self.panel_path()
        return self.spark.read.schema(PANEL_SCHEMA).parquet(path).select(*PANEL_COLUMNS)

    def spend(self) -> DataFrame:
        """Spend rows of the panel (partition-pruned on ``record_type``)."""
        return self.panel().where(F.col("record_type") == "trust_spend")


def store(spark: SparkSession, df: DataFrame, name: str, partition_by=()) -> DataFrame:
    """Write ``df`` as Parquet in a fresh output folder and read it back.

    Reading back with the written schema keeps types and NULLs, and the
    stored copy cuts the lineage for every later stage.
    """
    path = new_output_path(spark, name)
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def _rules(self) -> DataFrame:
    from ledgerlens.operators.rules import apply_audit_rules

    return self.stage("rules", lambda: store(self.spark, apply_audit_rules(self.panel()), "rule_flags"))


def _flagged_panel(self) -> DataFrame:
    """Panel rows with their rule flags (one row per panel row)."""
    return self.panel().join(self.rules(), "record_id", "inner")


def _features(self) -> DataFrame:
    from ledgerlens.operators.features import impute_features

    return self.stage("features", lambda: store(self.spark, impute_features(self.panel(), self.cfg.features), "features"))


def _train_features(self) -> DataFrame:
    from ledgerlens.operators.features import baseline_rows

    return baseline_rows(self.features(), self.panel())


def _standardised(self) -> DataFrame:
    from ledgerlens.operators.features import standardise_features

    return self.stage(
        "standardised",
        lambda: store(
            self.spark,
            standardise_features(self.features(), self.train_features(), self.cfg.features),
            "standardised",
        ),
    )


Study.rules = _rules
Study.flagged_panel = _flagged_panel
Study.features = _features
Study.train_features = _train_features
Study.standardised = _standardised
