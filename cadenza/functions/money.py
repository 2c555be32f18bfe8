"""Exact decimal arithmetic for money, means and shares.

Spark's decimal division keeps six fractional digits and rounds, so rounding
its result again to two places can round twice (1.0049999 -> 1.005000 ->
1.01). ``ratio`` avoids that: it rounds the exact quotient half away from
zero with integral division, which is exact for decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE = "decimal(26,6)"
RESULT = "decimal(38,2)"


def money(col: Column | str) -> Column:
    """A money amount as ``decimal(38,2)``, the type of every summed amount."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(RESULT)


def round2(col: Column | str) -> Column:
    """Round a decimal half away from zero to two places, as ``decimal(38,2)``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c.cast(WIDE), 2).cast(RESULT)


def _floor_div(a: Column, b: Column) -> Column:
    # Exact for non-negative decimals: a - a % b is a multiple of b.
    return (a - a % b) / b


def ratio(num: Column, den: Column, places: int = 2, in_scale: int = 6) -> Column:
    """``num / den`` rounded half away from zero to ``places`` places.

    Inputs are integers or decimals with at most ``in_scale`` fractional
    digits and 20 integer digits. The result is ``decimal(38, places)``; it
    is NULL when ``den`` is 0 or NULL.
    """
    # Narrow enough that products stay under 38 digits, so Spark keeps every
    # fractional digit instead of cutting the scale back to six.
    wide = f"decimal({20 + in_scale},{in_scale})"
    n = num.cast(wide)
    d = den.cast(wide)
    twice_scale = F.lit(2 * 10 ** places).cast("decimal(8,0)")
    q = _floor_div(twice_scale * F.abs(n) + F.abs(d), F.lit(2).cast("decimal(1,0)") * F.abs(d))
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return F.when(d != 0, (signed / F.lit(10 ** places).cast("decimal(8,0)"))
                  .cast(f"decimal(38,{places})"))


def percent(part: Column, whole: Column, places: int = 2) -> Column:
    """``100 * part / whole`` rounded half away from zero; NULL when ``whole`` is 0."""
    return ratio(part.cast(WIDE) * F.lit(100).cast("decimal(3,0)"), whole, places)


def mean2(col: Column | str) -> Column:
    """Aggregate: the exact mean of the non-NULL values, rounded to two places."""
    c = F.col(col) if isinstance(col, str) else col
    return ratio(F.sum(c.cast(WIDE)), F.count(c))


def ratio_sql(num: str, den: str, places: int = 2) -> str:
    """DuckDB SQL text with the same exact rounding as :func:`ratio`.

    Both operands are scaled to integers (at most six fractional digits) and
    divided with integer division, so no floating point is involved.
    """
    n = f"CAST(({num}) * 1000000 AS HUGEINT)"
    d = f"CAST(({den}) * 1000000 AS HUGEINT)"
    scale = 10 ** places
    q = f"((2 * {scale} * abs({n}) + abs({d})) // (2 * abs({d})))"
    return (f"(CASE WHEN ({den}) IS NULL OR ({den}) = 0 THEN NULL "
            f"ELSE CAST(CAST(sign({n}) * sign({d}) * {q} AS DOUBLE) / {scale} "
            f"AS DECIMAL(38,{places})) END)")


def percent_sql(part: str, whole: str, places: int = 2) -> str:
    """DuckDB SQL text for :func:`percent`."""
    return ratio_sql(f"100 * ({part})", whole, places)
