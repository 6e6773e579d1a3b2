"""Positions, running values and exact quantiles within ordered groups, skew-safe.

A window partitioned by a group key sends the whole group to one task; one
buyer-supplier pair or one period can hold a third of all rows. Here the rows
are range-sorted on (group, order) instead, so a hot group is split across
many partitions. Each task passes over its sorted rows once, counts within
the groups it meets, and marks its last row. What a group that goes on in the
next partition has counted so far is then carried over through a table of those
last rows, one for each partition. No step holds a group in one task, shuffles
the rows a second time or passes rows through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.session import store_new


def _asc(c) -> Column:
    return F.col(c).asc_nulls_last() if isinstance(c, str) else c


def _differs(a: pa.Array, b: pa.Array) -> np.ndarray:
    """Whether values differ row by row, where null equals null and NaN equals NaN."""
    out = pc.or_(pc.fill_null(pc.not_equal(a, b), False), pc.xor(a.is_null(), b.is_null()))
    if pa.types.is_floating(a.type):
        out = pc.and_not(out, pc.fill_null(pc.and_(pc.is_nan(a), pc.is_nan(b)), False))
    return out.to_numpy(zero_copy_only=False)


def _along(n_by: int, n_lag: int, n_sums: int, fields: T.StructType):
    """A function of a task's sorted rows: where each stands in the task and in its group.

    It takes a struct of ``n_by`` columns of the group, ``n_lag`` whose previous values are wanted,
    and ``n_sums`` to add up. Positions and sums count from the task's first row; its last row is marked.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        at = start = total = base = 0  # of the next row, and of the first row of the last row's group
        last = ready = None

        def finished(end: bool) -> pa.Array:
            ends = np.zeros(len(ready[0]), bool)
            ends[-1] = end
            return pa.StructArray.from_arrays([*ready, pa.array(ends)], names=fields.names)

        for batch in batches:
            n = len(batch)
            if not n:
                continue
            if ready:
                yield finished(False)
            columns = batch.flatten()
            keys = columns[: n_by + n_lag]
            previous = [pa.concat_arrays([x, c.slice(0, n - 1)]) for x, c in zip(last or [c.slice(0, 1) for c in keys], keys)]
            new = np.zeros(n, bool)
            for c, x in zip(keys[:n_by], previous):
                new |= _differs(c, x)
            new[0] |= last is None
            local = at + np.arange(n)
            begins = np.maximum.accumulate(np.where(new, local, start))
            ready = [pa.array(local), pa.array(begins)]
            ready += [pc.if_else(pa.array(new), pa.scalar(None, x.type), x) for x in previous[n_by:]]
            if n_sums:
                values = np.stack([c.to_numpy() for c in columns[len(keys) :]])
                before = np.reshape(total, (-1, 1)) + np.cumsum(values, axis=1) - values
                bases = np.where(begins >= at, before[:, np.maximum(begins - at, 0)], np.reshape(base, (-1, 1)))
                ready += [pa.array(x) for x in before - bases]
                total, base = before[:, -1] + values[:, -1], bases[:, -1]
            at, start, last = at + n, begins[-1], [c.slice(n - 1, 1) for c in keys]
        if ready:
            yield finished(True)

    return F.arrow_udf(run, fields).asNondeterministic()


def sequence_within(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence,
    lag: Sequence[str] = (),
    count_before: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add ordering columns to ``df`` for groups ``by`` sorted by ``order``.

    Added columns:

    * ``_row_index``: 0-based position in the global (by, order) order,
      groups sorted ascending with NULLs last;
    * ``_pos``: 0-based position inside the group;
    * ``_prev_<c>`` for each ``c`` in ``lag``: value of the previous row of the
      group, NULL on its first row;
    * one column per ``count_before`` entry: the sum, over earlier rows of
      the group, of the expression cast to BIGINT (a boolean counts rows).

    ``order`` items are column names (ascending, NULLs first) or sort Columns.
    """
    count_before = dict(count_before or {})
    by = list(by)
    order_exprs = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]
    tagged = df.withColumns(
        {f"_cb_{k}": F.coalesce(v.cast("long"), F.lit(0)) for k, v in count_before.items()}
    ) if count_before else df
    sorted_rows = tagged.orderBy(*[_asc(b) for b in by], *order_exprs)
    fields = T.StructType().add("_local", "long").add("_start", "long")
    for c in lag:
        fields.add(f"_lp_{c}", df.schema[c].dataType)
    for k in count_before:
        fields.add(f"_lcb_{k}", "long")
    fields.add("_end", "boolean")
    used = [*[F.col(c) for c in [*by, *lag]], *[F.col(f"_cb_{k}") for k in count_before]] or [F.lit(True)]
    used = F.struct(*[c.alias(f"c{i}") for i, c in enumerate(used)])
    placed = sorted_rows.select("*", F.spark_partition_id().alias("_pid"), _along(len(by), len(lag), len(count_before), fields)(used).alias("_at"))
    staged = store_new(placed.select(*tagged.columns, "_pid", "_at.*"), "sorted-rows")

    # One row per partition, so these windows are tiny. A group that fills whole
    # partitions is the last one of each of them.
    ends = staged.where("_end")
    so_far = Window.partitionBy(*by).orderBy("_pid")
    group = {"n": F.sum(F.col("_local") - F.col("_start") + 1).over(so_far)}
    group |= {f"cb_{k}": F.sum(F.col(f"_lcb_{k}") + F.col(f"_cb_{k}")).over(so_far) for k in count_before}
    ends = ends.select(
        "_pid",
        (F.col("_local") + 1).alias("_pn"),
        F.struct(
            *[F.col(b).alias(f"by_{i}") for i, b in enumerate(by)],
            *[F.col(c).alias(f"last_{c}") for c in lag],
            *[c.alias(name) for name, c in group.items()],
        ).alias("_end_group"),
    )
    in_order = Window.orderBy("_pid")
    parts = ends.select(
        "_pid",
        (F.sum("_pn").over(in_order) - F.col("_pn")).alias("_poff"),
        F.lag("_end_group").over(in_order).alias("_carry"),
    )
    joined = staged.join(F.broadcast(parts), "_pid", "inner")

    carry = F.col("_carry")
    goes_on = (F.col("_start") == 0) & carry.isNotNull()
    for i, b in enumerate(by):
        goes_on = goes_on & F.col(b).eqNullSafe(carry[f"by_{i}"])
    joined = joined.withColumn("_goes_on", goes_on)
    carried = lambda name: F.when(F.col("_goes_on"), carry[name]).otherwise(F.lit(0))
    out_cols = {
        "_row_index": F.col("_poff") + F.col("_local"),
        "_pos": carried("n") + F.col("_local") - F.col("_start"),
    }
    for c in lag:
        out_cols[f"_prev_{c}"] = F.when(F.col("_goes_on") & (F.col("_local") == 0), carry[f"last_{c}"]).otherwise(
            F.col(f"_lp_{c}")
        )
    for k in count_before:
        out_cols[k] = carried(f"cb_{k}") + F.col(f"_lcb_{k}")
    return joined.withColumns(out_cols).select(*df.columns, *out_cols)


def exact_quantiles(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Exact, linearly interpolated quantiles of ``value`` per group.

    The quantile ``q`` of ``n`` sorted non-null values is
    ``v[lo] + (q(n-1) - lo) * (v[hi] - v[lo])`` with ``lo``/``hi`` the floor
    and ceiling of ``q(n-1)``, as NumPy's default. Equal values are counted
    first and only distinct values are ranked with :func:`sequence_within`, so
    neither a large group nor a value that most rows share meets in one task.
    Returns one row per group with a column per entry of ``quantiles`` and ``n``.
    """
    by = list(by)
    base = df.select(*by, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    counts = base.groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_c"))
    seq = sequence_within(counts, by, [F.col("_v").asc()], count_before={"_before": F.col("_c")})
    totals = counts.groupBy(*by).agg(F.sum("_c").alias("_total"))
    totals = totals.select(*[F.col(b).alias(f"_t_{b}") for b in by], "_total")
    same = F.lit(True)
    for b in by:
        same = same & F.col(b).eqNullSafe(F.col(f"_t_{b}"))
    ranked = seq.join(totals, same) if by else seq.crossJoin(F.broadcast(totals))
    last = F.col("_total").cast("double") - F.lit(1.0)
    needed = F.lit(False)
    aggs = [F.first("_total").alias("n")]
    for name, q in quantiles.items():
        p = last * F.lit(float(q))
        lo, hi = F.floor(p), F.ceil(p)
        holds = {
            end: (F.col("_before") <= at) & (at < F.col("_before") + F.col("_c")) for end, at in (("lo", lo), ("hi", hi))
        }
        needed = needed | holds["lo"] | holds["hi"]
        aggs += [
            F.max(F.when(holds["lo"], F.col("_v"))).alias(f"_lo_{name}"),
            F.max(F.when(holds["hi"], F.col("_v"))).alias(f"_hi_{name}"),
            F.first(p - lo).alias(f"_fr_{name}"),
        ]
    picked = ranked.where(needed).groupBy(*by).agg(*aggs)
    return picked.select(
        *by,
        "n",
        *[
            (
                F.col(f"_lo_{name}")
                + F.col(f"_fr_{name}") * (F.col(f"_hi_{name}") - F.col(f"_lo_{name}"))
            ).alias(name)
            for name in quantiles
        ],
    )


def exact_quantile_value(df: DataFrame, value: str, q: float):
    """One exact quantile of a whole column as a Python float (None if empty).

    Only the scalar reaches the driver.
    """
    row = exact_quantiles(df, value, [], {"q": q}).first()
    return None if row is None else row["q"]
