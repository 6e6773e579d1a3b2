"""Parsing and normalisation of the text columns of raw spend and notice files.

Every function returns a Column and never raises on bad input: text that does
not fit the accepted forms becomes NULL, so ANSI mode can stay on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Company-form suffixes removed from the end of a supplier name (one of them).
SUPPLIER_SUFFIXES = ("LTD", "LIMITED", "PLC", "LLP", "INC")
# Characters that the matching key of a supplier may hold.
SUPPLIER_CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789& "

ISO_DATE_RE = r"^(\d{4}-\d{2}-\d{2})( 00:00:00(\.0)?)?$"
DAY_FIRST_RE = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
DAY_FIRST_SHORT_RE = r"^(\d{1,2})/(\d{1,2})/(\d{2})$"
AMOUNT_RE = r"^-?\d+(\.\d+)?$"
# ISO-8601 instant: date, 'T', time with optional fraction, then 'Z' or an offset.
INSTANT_RE = r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2})(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"


WHITE_SPACE = " \t\n\x0b\f\r"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (tabs included, unlike ``trim``)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def _as_midnight(d: Column) -> Column:
    """DATE to a zone-less midnight timestamp (no time-zone arithmetic)."""
    return d.cast("timestamp_ntz")


def parse_iso_midnight(s: Column) -> Column:
    """``yyyy-MM-dd`` with an optional `` 00:00:00`` or `` 00:00:00.0`` suffix.

    ``s`` must already be stripped (see :func:`strip_ws`).
    """
    return F.when(
        s.rlike(ISO_DATE_RE),
        _as_midnight(F.try_to_date(F.substring(s, 1, 10), "yyyy-MM-dd")),
    )


def parse_day_first_date(s: Column, two_digit_years: bool = False) -> Column:
    """``dd/MM/yyyy`` (leading zeros optional); with ``two_digit_years`` also
    ``dd/MM/yy``, where 00-68 mean 2000-2068 and 69-99 mean 1969-1999.

    ``s`` must already be stripped. Impossible dates give NULL.
    """
    out = F.when(s.rlike(DAY_FIRST_RE), _as_midnight(F.try_to_date(s, "d/M/yyyy")))
    if two_digit_years:
        yy = F.substring_index(s, "/", -1).cast("int")
        year = F.when(yy <= 68, yy + 2000).otherwise(yy + 1900)
        long_text = F.concat(F.substring_index(s, "/", 2), F.lit("/"), year.cast("string"))
        out = out.when(
            s.rlike(DAY_FIRST_SHORT_RE),
            _as_midnight(F.try_to_date(long_text, "d/M/yyyy")),
        )
    return out


def parse_spend_date(s: Column, two_digit_years: bool = False) -> Column:
    """Payment date of a spend row, decided per row.

    Text starting ``yyyy-MM-dd`` is ISO (midnight suffix allowed); any other
    text is day-first. The result is a zone-less midnight timestamp or NULL.
    ``s`` must already be stripped.
    """
    return F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}"), parse_iso_midnight(s)).otherwise(
        parse_day_first_date(s, two_digit_years)
    )


def parse_utc_instant(s: Column) -> Column:
    """ISO-8601 instant with ``Z`` or an ``+hh:mm`` offset, as zone-less UTC.

    The wall-clock time is rebuilt from the text and the offset subtracted,
    so no session time zone takes part. ``s`` must already be stripped.
    """
    ok = s.rlike(INSTANT_RE)
    day = _as_midnight(F.try_to_date(F.substring(s, 1, 10), "yyyy-MM-dd"))
    frac = F.regexp_extract(s, INSTANT_RE, 3)
    seconds = F.concat(F.substring(s, 18, 2), F.when(frac == "", F.lit("")).otherwise(frac))
    zone = F.regexp_extract(s, INSTANT_RE, 4)
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_minutes = F.when(zone == "Z", F.lit(0)).otherwise(
        sign * (F.substring(zone, 2, 2).cast("int") * 60 + F.substring(zone, 5, 2).cast("int"))
    )
    wall = day + F.make_dt_interval(
        F.lit(0),
        F.substring(s, 12, 2).cast("int"),
        F.substring(s, 15, 2).cast("int") - offset_minutes,
        seconds.cast("decimal(18,6)"),
    )
    return F.when(ok & day.isNotNull(), wall)


def parse_amount(c) -> Column:
    """Money text to DOUBLE: drop ``,`` and ``£``, trim, then an optional ``-``,
    digits and an optional decimal part. Anything else (``(5.00)``, ``nan``,
    ``-``, empty) is NULL rather than a guess."""
    s = strip_ws(F.translate(_col(c).cast("string"), ",£", ""))
    return F.when(s.rlike(AMOUNT_RE), s.cast("double"))


def normalise_supplier(c) -> Column:
    """Matching key of a supplier name.

    Upper-case and strip; delete characters outside ``A-Z0-9&`` and space;
    remove one trailing company-form suffix; collapse runs of spaces. NULL
    stays NULL. ``ACME LTD .`` keeps its suffix, as the dot is deleted after
    the space, and ``CO`` is not a suffix.
    """
    s = strip_ws(F.upper(_col(c)))
    # A pattern of what to delete takes about ten times as long.
    others = F.translate(s, SUPPLIER_CHARACTERS, "")
    s = F.call_function("translate", s, others, F.lit(""))
    s = F.regexp_replace(s, r"\s+(" + "|".join(SUPPLIER_SUFFIXES) + r")$", "")
    return F.regexp_replace(s, r"\s+", " ")


def normalise_entity(c) -> Column:
    """Matching key of a buyer name: upper-cased and stripped."""
    return strip_ws(F.upper(_col(c)))
