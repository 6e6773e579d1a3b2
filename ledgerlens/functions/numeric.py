"""Numeric column helpers: reproducible rounding and seeded uniforms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_dp(c, dp: int) -> Column:
    """Round half to even at ``dp`` decimals through ``rint`` on a scaled value.

    ``round``/``bround`` on doubles disagree with NumPy on near-ties; scaling
    and ``rint`` gives the same double as NumPy for 1-4 decimals.
    """
    m = float(10 ** dp)
    col = F.col(c) if isinstance(c, str) else c
    return F.rint(col * F.lit(m)) / F.lit(m)


def seeded_uniform(seed, purpose: str, *keys) -> Column:
    """Repeatable uniform in [0, 1) from seed, purpose and row keys.

    The first 13 hex digits of an MD5 digest give 52 random bits, so the value
    depends only on its inputs, never on partitioning or row order.
    """
    parts = [F.lit(str(seed)), F.lit(purpose)] + [
        (F.col(k) if isinstance(k, str) else k).cast("string") for k in keys
    ]
    digest = F.md5(F.concat_ws("|", *parts))
    bits = F.conv(F.substring(digest, 1, 13), 16, 10).cast("decimal(20,0)")
    return (bits / F.lit(2 ** 52)).cast("double")
