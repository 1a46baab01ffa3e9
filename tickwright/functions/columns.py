"""Column expressions shared by the operators.

Decimal rounding is done exactly.  Spark's decimal division keeps a limited
number of digits (16 for a mean of ``decimal(20,8)`` values) and rounds
there, so rounding that result again to 8 places can be off by one unit when a
group is very large.  The helpers below work on integer "units" (value times
10^scale) and round with an integer quotient and remainder, which is exact for
any group size.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

UNIT_SCALE = 8


def units(col: Column, scale: int = UNIT_SCALE) -> Column:
    """A decimal value as an integer count of 10^-scale units, ``decimal(38,0)``."""
    return (col * F.lit(10 ** scale)).cast("decimal(38,0)")


def from_units(col: Column, scale: int = UNIT_SCALE, precision: int = 20) -> Column:
    """Inverse of ``units``: integer units back to ``decimal(precision, scale)``."""
    # A product of decimal(p1,0) and decimal(s,s) has precision p1 + s + 1; keeping
    # it within 38 digits keeps all ``scale`` places instead of letting Spark trim them.
    step = F.lit(Decimal(1).scaleb(-scale)).cast(f"decimal({scale},{scale})")
    return (col.cast(f"decimal({37 - scale},0)") * step).cast(f"decimal({precision},{scale})")


def floor_ratio(num: Column, den: Column) -> Column:
    """Exact ``floor(num / den)`` of integer decimals with ``den > 0``.

    ``pmod`` on decimals is exact, and ``num - pmod(num, den)`` divides evenly,
    so the final division has nothing to round.
    """
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    return ((n - F.pmod(n, d)) / d).cast("decimal(38,0)")


def round_half_up_ratio(num: Column, den: Column) -> Column:
    """``num / den`` rounded half away from zero to an integer, exactly.

    Both arguments are integer decimals; ``den`` must be positive.  For a
    non-negative ratio, half-up rounding is ``floor((2 * num + den) / (2 * den))``.
    """
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    magnitude = floor_ratio(F.abs(n) * 2 + d, d * 2)
    return (F.signum(n).cast("decimal(1,0)") * magnitude).cast("decimal(38,0)")


def mean_half_up(total: Column, count: Column, scale: int = UNIT_SCALE) -> Column:
    """Mean ``total / count`` rounded half-up to ``scale`` places as ``decimal(20,scale)``.

    ``total`` is a decimal sum with at most ``scale`` places; null when count is 0.
    """
    return F.when(count > 0, from_units(round_half_up_ratio(units(total, scale), count), scale))


def pct_change_half_up(new: Column, old: Column, places: int = 2) -> Column:
    """``(new - old) / old * 100`` rounded half-up to ``places``, as a double.

    Null when ``old`` is zero or null.
    """
    num = units(new - old) * F.lit(10 ** (places + 2))
    den = units(old)
    q = round_half_up_ratio(F.when(den < 0, -num).otherwise(num), F.abs(den))
    return F.when(old != 0, q.cast("double") / F.lit(float(10 ** places)))


def bucket_start(ts: Column, width_micros: Column | int) -> Column:
    """Start of the width-sized bucket holding ``ts``, aligned to 1970-01-01 UTC.

    ``pmod`` keeps instants before 1970 in the bucket below them.
    """
    w = width_micros if isinstance(width_micros, Column) else F.lit(int(width_micros))
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, w))


def tick_key(event_time: str = "event_time", id_col: str = "id") -> Column:
    """Ordering key of a tick: event time, then id, so equal times break by id."""
    return F.struct(F.col(event_time).alias("event_time"), F.col(id_col).alias("id"))


def current_row_key(created_at: str = "created_at", id_col: str = "id") -> Column:
    """Ordering key of an appended write: a null created_at counts as oldest."""
    return F.struct(F.col(created_at).isNotNull().alias("has_time"),
                    F.col(created_at).alias("created_at"), F.col(id_col).alias("id"))


def normalize_symbol(col: Column) -> Column:
    """Symbol as users type it, trimmed of white space and upper-cased."""
    return F.upper(F.regexp_replace(col, r"(?U)^\s+|\s+$", ""))


def currency_text(price: Column) -> Column:
    """Dollar text such as ``$41,234.57``: half-up to cents, comma thousands."""
    cents = F.round(price, 2)
    return F.when(price.isNotNull(),
                  F.concat(F.when(cents < 0, F.lit("-$")).otherwise(F.lit("$")),
                           F.format_number(F.abs(cents), 2)))


def iso_text_from_millis(millis: Column) -> Column:
    """Epoch milliseconds as UTC text ``yyyy-MM-ddTHH:mm:ss``, plus ``.SSSSSS``
    when the fraction is not zero."""
    ts = F.timestamp_millis(millis)
    return F.when(F.pmod(millis, F.lit(1000)) == 0,
                  F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")).otherwise(
        F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))


PRICE_LIMIT = 10 ** 12


def price_8(value: Column) -> Column:
    """A number (double or numeric text) rounded half-up to 8 places as
    ``decimal(20,8)``; null when it is not a finite number or its rounded
    magnitude reaches 10^12, the limit of the tick table's price columns."""
    exact = value.try_cast("decimal(38,20)")
    rounded = F.round(exact, 8)
    return F.when(F.abs(rounded) < F.lit(PRICE_LIMIT), rounded).cast("decimal(20,8)")


def compute_once(df, **exprs: Column):
    """Add columns computed exactly once per row.

    Catalyst's CollapseProject inlines a projected expression into every later
    use that only extracts from it (a field or map item), which for a JSON
    parse means parsing the same text once per extracted key and can push the
    generated code past the JVM's 64 KB method limit.  Producing the values
    through a one-element ``inline`` puts a Generate node between the parse
    and its uses, which projections are never collapsed through.
    """
    fields = F.struct(*[e.alias(name) for name, e in exprs.items()])
    return df.select("*", F.inline(F.array(fields)))
