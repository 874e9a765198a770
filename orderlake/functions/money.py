"""Exact decimal arithmetic for money, margins and means.

Measures are typed as doubles, but totals and rounded figures must not depend on
partition order or on binary floating point. Each measure therefore stands for the
decimal number its text spelled (a double's shortest decimal form), and a total keeps
its digits in two classes:

* ``exact``: the digits from 10^15 down to 10^-12, summed as decimals;
* ``rest``: what lies outside them, summed as doubles. It is NULL for ordinary money.

So an absurd amount of 1e300 beside one of 0.01 neither stops a job nor swallows the
cents once it is taken back out. Results are rounded half away from zero.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY_SCALE = 4
_WIDE_INT = DecimalType(38, 0)

#: Digits of one measure that are summed as decimals. Sums have ten digits more.
_EXACT = DecimalType(28, 12)
_EXACT_LIMIT = 1e16
# A total below 10^19, with room for the factors of a rounded quotient.
_QUOTIENT = DecimalType(31, 12)


def _has_few_places(value: Column) -> Column:
    """Whether a double is the nearest one to a decimal with ``MONEY_SCALE`` places, as money is."""
    unit = F.lit(float(10**MONEY_SCALE))
    return F.rint(value * unit) / unit == value


def _exact_part(value: Column) -> Column:
    return F.when(F.abs(value) < F.lit(_EXACT_LIMIT), value).cast(_EXACT)


def _rest_part(value: Column) -> Column:
    further_places = F.when(F.abs(value) < F.lit(_EXACT_LIMIT), value).cast(DecimalType(37, 21)) - _exact_part(value)
    return F.when(F.abs(value) >= F.lit(_EXACT_LIMIT), value).when(~_has_few_places(value), further_places.cast("double"))


def _total(exact: Column, rest: Column) -> Column:
    return F.struct(exact.alias("exact"), rest.alias("rest"))


def as_total(value: Column) -> Column:
    """One double measure as a total."""
    return _total(_exact_part(value), _rest_part(value))


def exact_sum(value: Column) -> Column:
    """Total of a double measure (aggregate). Read it with the functions below."""
    return _total(F.sum(_exact_part(value)), F.sum(_rest_part(value)))


def sum_totals(total: Column, window=None) -> Column:
    """Total of totals: an aggregate, or a running sum over ``window``."""
    parts = [F.sum(total[part]) for part in ("exact", "rest")]
    return _total(*[p.over(window) if window is not None else p for p in parts])


def add_totals(a: Column, b: Column) -> Column:
    """Sum of two totals in one row; a total without any value counts as nothing."""
    parts = []
    for part, kind in (("exact", "decimal(37,12)"), ("rest", "double")):
        x, y = a[part].cast(kind), b[part].cast(kind)
        parts.append(F.when(x.isNull(), y).when(y.isNull(), x).otherwise(x + y))
    return _total(*parts)


def negated(total: Column) -> Column:
    return _total(-total["exact"], -total["rest"])


def has_value(total: Column) -> Column:
    """Whether any non-NULL measure went into the total."""
    return total["exact"].isNotNull() | total["rest"].isNotNull()


def _in_doubles(total: Column) -> Column:
    exact, rest = total["exact"].cast("double"), total["rest"]
    return F.coalesce(exact + rest, exact, rest)


def _with_small_rest(total: Column) -> Column:
    """Both classes as one decimal; NULL when there is no rest or it needs too many digits."""
    return total["exact"].try_cast(DecimalType(28, 12)) + total["rest"].try_cast(DecimalType(20, 19))


def to_double(total: Column) -> Column:
    """The unrounded total; NULL when there is no value."""
    return F.coalesce(_with_small_rest(total).cast("double"), _in_doubles(total))


def round_to_double(total: Column, places: int = 2) -> Column:
    """The total rounded half away from zero; NULL when there is no value."""
    usual = F.when(total["rest"].isNull(), F.round(total["exact"], places).cast("double"))
    return F.coalesce(usual, F.round(_with_small_rest(total), places).cast("double"), F.round(_in_doubles(total), places))


def _rounded_ratio(part: Column, whole: Column, estimate: Column, places: int, times: int) -> Column:
    """``times * part / whole`` of decimals, rounded half away from zero with integer
    arithmetic. Where they are NULL or too large, the ``estimate`` of part / whole counts."""
    n, d = part.try_cast(_QUOTIENT), whole.try_cast(_QUOTIENT)
    factor = times * 10**places
    twice = F.lit(2 * factor).cast(DecimalType(len(str(2 * factor)), 0))
    magnitude = F.call_function("div", F.abs(n) * twice + F.abs(d), F.abs(d) * F.lit(2).cast(DecimalType(1, 0)))
    signed = F.when(estimate < 0, -magnitude).otherwise(magnitude).cast("double") / F.lit(float(10**places))
    fits_long = F.abs(estimate) < F.lit(1e18 / factor)
    return F.coalesce(F.when(fits_long, signed), F.round(estimate * F.lit(float(times)), places))


def ratio(part: Column, whole: Column, places: int, times: int = 1) -> Column:
    """``times * part / whole`` of two totals, rounded; NULL when whole is 0 or either has no value.

    The division is exact up to 10^19 and 12 decimal places, and in doubles beyond.
    """
    n, d = (F.when(F.coalesce(t["rest"], F.lit(0.0)) == 0, t["exact"]) for t in (part, whole))
    return _rounded_ratio(n, d, F.try_divide(_in_doubles(part), _in_doubles(whole)), places, times)


def percent(part: Column, whole: Column, places: int = 2) -> Column:
    """``100 * part / whole`` of two totals, rounded; NULL when whole is 0 or NULL or part is NULL."""
    return ratio(part, whole, places, times=100)


def exact_mean(value: Column, places: int, integral: bool = False) -> Column:
    """Mean of the non-NULL values rounded half away from zero (aggregate)."""
    if integral:
        return rounded_quotient(F.sum(value.cast("long")), F.count(value), places)
    count = _total(F.count(value).cast(_EXACT), F.lit(None).cast("double"))
    return ratio(exact_sum(value), count, places)


def _as_scaled_integer(value: Column, factor: int) -> Column:
    """``value * factor`` as an integral decimal; exact for decimal or integral input."""
    return (value.cast(DecimalType(28, MONEY_SCALE)) * F.lit(factor).cast(DecimalType(19, 0))).cast(_WIDE_INT)


def rounded_quotient(numerator: Column, denominator: Column, places: int) -> Column:
    """``numerator / denominator`` of counts, or of decimals with up to ``MONEY_SCALE``
    places, rounded half away from zero, as a double.

    NULL when either side is NULL or the denominator is 0. Both sides are
    brought to integers at the money scale and divided with ``div``, so the
    rounding is exact however large the totals get.
    """
    unit = 10**MONEY_SCALE
    n = _as_scaled_integer(numerator, unit * 10**places)
    d = _as_scaled_integer(denominator, unit)
    magnitude = F.call_function(
        "div", (F.lit(2) * F.abs(n) + F.abs(d)).cast(_WIDE_INT), (F.lit(2) * F.abs(d)).cast(_WIDE_INT)
    )
    negative = (n < 0) != (d < 0)
    signed = F.when(negative & (n != 0), -magnitude).otherwise(magnitude)
    return F.when(d != 0, signed.cast("double") / F.lit(float(10**places)))


# Results per line use 64-bit integers in units of 10^-MONEY_SCALE where both measures
# have no more places and lie below this bound: several times faster than wide decimals.
_FAST_LIMIT = 1e10


def _scaled_units(value: Column) -> Column:
    return F.rint(value * F.lit(float(10**MONEY_SCALE))).cast("long")


def _half_up_long(n: Column, d: Column) -> Column:
    """round(n / d) half away from zero for longs (d != 0)."""
    magnitude = F.call_function("div", F.lit(2) * F.abs(n) + F.abs(d), F.lit(2) * F.abs(d))
    return F.when((n < 0) != (d < 0), -magnitude).otherwise(magnitude)


def _as_decimal(value: Column, kind: DecimalType = _EXACT) -> Column:
    """The measure as a decimal; NULL when the type cannot hold all of its digits."""
    exact = value.try_cast(kind)
    return F.when(exact.cast("double") == value, exact)


def _is_ordinary(value: Column) -> Column:
    return (F.abs(value) < F.lit(_FAST_LIMIT)) & _has_few_places(value)


def _apart(compute: Callable[..., Column], *values: Column) -> Column:
    """``compute(*values)`` for the few lines that need wide decimals.

    As a function over an array it stays out of the code that Spark generates for the
    usual lines, which would otherwise be one method too long for the JVM to compile.
    """
    row = F.struct(*[v.alias(f"v{i}") for i, v in enumerate(values)])
    return F.get(F.transform(F.array(row), lambda r: compute(*[r[f"v{i}"] for i in range(len(values))])), F.lit(0))


def line_margin_pct(profit: Column, sales: Column, places: int = 2) -> Column:
    """Line profit margin in percent from double measures.

    0 when sales is 0 or NULL, else 100 * profit / sales (NULL when profit is).
    """
    fast = _half_up_long(_scaled_units(profit) * F.lit(100 * 10**places), _scaled_units(sales)).cast("double")

    def exact(p: Column, s: Column) -> Column:
        return _rounded_ratio(_as_decimal(p), _as_decimal(s), F.try_divide(p, s), places, 100)

    return (
        F.when(sales.isNull() | (sales == 0), F.lit(0.0))
        .when(_is_ordinary(profit) & _is_ordinary(sales), fast / F.lit(float(10**places)))
        .otherwise(_apart(exact, profit, sales))
    )


def discounted(amount: Column, rate: Column, places: int = 2) -> Column:
    """``amount * (1 - rate)`` from double measures, rounded; NULL if either is NULL.

    Exact for amounts below 10^11 with up to 12 places, in doubles beyond.
    """
    unit = 10**MONEY_SCALE
    product = _scaled_units(amount) * (F.lit(unit) - _scaled_units(rate))
    fast = _half_up_long(product, F.lit(unit * unit // 10**places)).cast("double") / F.lit(float(10**places))

    def exact(a: Column, r: Column) -> Column:
        kept = F.lit(1).cast(DecimalType(1, 0)) - _as_decimal(r, DecimalType(13, 12))
        product = F.round(_as_decimal(a, DecimalType(23, 12)) * kept, places).cast("double")
        return F.coalesce(product, F.round(a * (F.lit(1.0) - r), places))

    ordinary = _is_ordinary(amount) & _has_few_places(rate) & (F.abs(rate) <= F.lit(1.0))
    return F.when(ordinary, fast).otherwise(_apart(exact, amount, rate))


def sql_rounded_quotient(numerator: str, denominator: str, places: int) -> str:
    """DuckDB twin of :func:`rounded_quotient`, for SQL reference queries.

    Both sides are SQL expressions of decimals with at most ``MONEY_SCALE`` places.
    """
    unit = 10**MONEY_SCALE
    n = f"CAST(({numerator}) * {unit * 10**places} AS HUGEINT)"
    d = f"CAST(({denominator}) * {unit} AS HUGEINT)"
    return (
        f"(CASE WHEN {d} <> 0 THEN CAST(sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))) "
        f"AS DOUBLE) / {10**places} END)"
    )


def sql_round_money(value: str, places: int = 2) -> str:
    """DuckDB: round a decimal half away from zero, as a double."""
    return f"CAST(round({value}, {places}) AS DOUBLE)"
