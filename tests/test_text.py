"""Matching keys of names against the same rules in plain Python."""

import re

from pyspark.sql import functions as F

from ledgerlens.functions.text import normalise_supplier


def test_supplier_keys_keep_only_their_characters(spark):
    # Names made up for this test.
    names = ["Acme & Sons Ltd", "  b.c.  Supplies \t PLC ", "Café (North) Limited", "\U0001f600 9-5 Inc", "a\x00b LTD .", "^-]\\", "", None]

    def key(name):
        if name is None:
            return None
        kept = re.sub(r"[^A-Z0-9& ]", "", name.upper().strip(" \t\n\x0b\f\r"))
        return re.sub(r"\s+", " ", re.sub(r"\s+(LTD|LIMITED|PLC|LLP|INC)$", "", kept))

    rows = spark.createDataFrame(list(enumerate(names)), "id int, name string").select("id", normalise_supplier("name").alias("key"))
    assert [r.key for r in rows.orderBy(F.col("id")).collect()] == [key(n) for n in names]
