"""Column expressions.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation. Rates and averages that must round exactly are computed with
integer division on decimals rather than on doubles.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English month names, January first.
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December"]

# A plain decimal number: digits with an optional fraction, optional leading minus.
PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_div(num, den, scale: int, precision: int = 20) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places, computed exactly.

    ``num`` and ``den`` may be integer or decimal columns with up to 6 places;
    ``den`` is positive (a count or an amount). The quotient is an integral division of decimals (SQL
    ``div``), so no double rounding occurs. Null when ``den`` is 0 or null.
    """
    n = _col(num).cast("decimal(30,6)")
    d = _col(den).cast("decimal(28,6)")
    doubled = F.abs(n) * F.lit(Decimal(2 * 10 ** scale)) + d
    whole = F.call_function("div", doubled, d * F.lit(Decimal(2)))
    signed = F.when(n < 0, -whole).otherwise(whole)
    unit = F.lit(Decimal(1).scaleb(-scale))
    out = (signed.cast("decimal(38,0)") * unit).cast(f"decimal({precision},{scale})")
    return F.when(d > 0, out)


def rate_pct(part, whole, scale: int = 2, precision: int = 5) -> Column:
    """100 x part / whole rounded half up, for counts."""
    return round_div(_col(part).cast("decimal(20,0)") * F.lit(100), whole, scale, precision)


def month_start(date_col) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(date_col), "month")


def month_name(month_col) -> Column:
    """Full English month name of a month number 1-12."""
    names = F.array(*[F.lit(m) for m in MONTH_NAMES])
    return F.try_element_at(names, _col(month_col).cast("int"))


def months_between_starts(start, end) -> Column:
    """Whole calendar months from the month of ``start`` to the month of ``end``."""
    s, e = _col(start), _col(end)
    return (F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))


def is_plain_number(text) -> Column:
    """True where the text is a plain decimal number."""
    return _col(text).rlike(PLAIN_NUMBER)


def plain_number(text) -> Column:
    """The number in a text that is a plain decimal number; null for anything else."""
    t = _col(text)
    return F.when(is_plain_number(t), t.cast("double"))


def nan_to_null(c) -> Column:
    """The value, with NaN made null."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def tenure_band(months) -> Column:
    """Tenure band label: first match of <= 3, 6, 12, 24 months, else 24+ (en dash in labels)."""
    m = _col(months)
    return (F.when(m <= 3, "0–3 months").when(m <= 6, "4–6 months")
            .when(m <= 12, "7–12 months").when(m <= 24, "13–24 months")
            .otherwise("24+ months"))


def weighted_label(key, shares: dict[str, float], seed: int) -> Column:
    """One of the labels of ``shares``, drawn for each key with these shares by a hash of key and seed.

    A key keeps its label whatever other rows there are. Shares must add up to 1.
    """
    if abs(sum(shares.values()) - 1) > 1e-9 or min(shares.values()) < 0:
        raise ValueError("shares must be positive and add up to 1")
    steps = 2 ** 40
    place = F.pmod(F.xxhash64(F.lit(seed), _col(key)), F.lit(steps))
    *firsts, last = shares
    label, bound = F.lit(last), 1.0 - shares[last]
    for name in reversed(firsts):
        label = F.when(place < int(bound * steps), F.lit(name)).otherwise(label)
        bound -= shares[name]
    return label
