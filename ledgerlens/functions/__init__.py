"""Column expressions shared by the operators."""

from ledgerlens.functions.text import (
    parse_amount,
    parse_day_first_date,
    parse_iso_midnight,
    parse_spend_date,
    parse_utc_instant,
    normalise_entity,
    normalise_supplier,
    strip_ws,
)
from ledgerlens.functions.numeric import round_dp, seeded_uniform

__all__ = [
    "parse_amount",
    "parse_day_first_date",
    "parse_iso_midnight",
    "parse_spend_date",
    "parse_utc_instant",
    "normalise_entity",
    "normalise_supplier",
    "strip_ws",
    "round_dp",
    "seeded_uniform",
]
