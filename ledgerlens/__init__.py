"""ledgerlens: Spark-native auditing of public procurement spend.

The library turns inconsistent payment and tender files into one transaction
panel and runs the audit study over it as DataFrame operators: concentration
and shock analysis, learned anomaly detectors with explanations, audit rules,
statistical tests, buyer-supplier networks, supplier risk tiers and a star
schema for BI tools.

Sub-packages:

* ``functions``  column expressions (date, amount and name parsing, rounding,
  seeded uniforms, probability helpers).
* ``sources``    readers for the raw tables, the file-archive ingest and table I/O.
* ``operators``  ``DataFrame -> DataFrame`` operators of the study.
* ``plans``      whole jobs over a folder of tables, taking ``(spark, tables_dir)``.
* ``streaming``  Structured Streaming versions of ingest, monthly totals and scoring.
"""

from ledgerlens.config import StudyConfig

__all__ = ["StudyConfig"]
