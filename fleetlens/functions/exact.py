"""Exact decimal arithmetic for money and ratios.

Doubles such as 2.01 are really 2.00999999999999978...; dividing or averaging
them in floating point and rounding to cents can land on the wrong side of a
half cent, and double sums depend on the order rows arrive in.  These helpers
take each double as the shortest decimal that reads back as the same double
(Spark's double-to-decimal cast does exactly that), compute in decimal, and round
half-up.  The results are independent of partitioning and order.

Values that have no decimal image (NaN, infinities, magnitudes past the decimal
range) take a floating-point path instead: NaN stays NaN, as in the source data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Sums beyond the decimal range are taken in floating point.
# Per-row operands: up to 16 integer and 8 fraction digits.
ROW_DECIMAL = T.DecimalType(24, 8)
# Aggregation operands: 22 integer and 16 fraction digits, so a mean of cent
# values is exact to 16 places for groups below 10^14 rows.
SUM_DECIMAL = T.DecimalType(38, 16)

NAN = float("nan")


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _digits(c: Column) -> tuple[Column, Column]:
    """A double's shortest decimal as a whole number and the power of ten that it is multiplied by."""
    text = F.split(F.abs(c).cast("string"), "E")
    exponent = F.coalesce(F.get(text, F.lit(1)).try_cast("int"), F.lit(0))
    number = F.get(text, F.lit(0))
    return F.replace(number, F.lit(".")).cast("decimal(38,0)"), exponent - F.length(F.substring_index(number, ".", -1))


def _power_of_ten(n: Column) -> Column:
    return F.concat(F.lit("1"), F.repeat(F.lit("0"), F.greatest(n, F.lit(0)))).try_cast("decimal(38,0)")


def _half_up_quotient(above: Column, below: Column) -> Column:
    """The whole number nearest to a quotient of two decimals, neither of them negative."""
    return F.call_function("div", above * 2 + below, below * 2)


def half_up_ratio(numerator: str | Column, denominator: str | Column, scale: int = 100,
                  digits: int = 2) -> Column:
    """``round_half_up(numerator * scale / denominator, digits)`` on exact decimals.

    NULL when either side is NULL; otherwise NaN when either side is NaN (also
    over a zero denominator, as in IEEE arithmetic); otherwise NULL when the
    denominator is 0.  Numbers with more than 8 decimals are divided as whole numbers.
    Quotients that are too large to hold cents are rounded as doubles.
    """
    num, den, units = _c(numerator), _c(denominator), scale * 10 ** digits
    n, d = num.try_cast(ROW_DECIMAL), den.try_cast(ROW_DECIMAL)
    held = (n.cast("double") == num) & (d.cast("double") == den)
    (a, ea), (b, eb) = _digits(num), _digits(den)
    shifted = _half_up_quotient(F.try_multiply(a * F.lit(units), _power_of_ten(ea - eb)), F.try_multiply(b, _power_of_ten(eb - ea)))
    ratio = F.try_divide(num, den) * F.lit(float(scale))
    exact = (F.when(held, _half_up_quotient(F.abs(n) * F.lit(units), F.abs(d)))
             .when(F.abs(ratio) >= 0.1 ** (digits + 1), shifted).otherwise(0))
    return (F.when(num.isNull() | den.isNull() | (den == 0) & ~F.isnan(num), F.lit(None).cast("double"))
            .when(F.isnan(num) | F.isnan(den), F.lit(NAN))
            .when(F.abs(ratio) > 1e15, F.round(ratio, digits))
            .otherwise(F.signum(num) * F.signum(den) * exact / F.lit(float(10 ** digits)) + F.lit(0.0)))


def exact_mean(c: str | Column, digits: int = 2) -> Column:
    """Aggregate: mean of the non-NULL values, exact, rounded half-up; NaN if any is NaN."""
    c = _c(c)
    d = c.try_cast(SUM_DECIMAL)
    return (
        F.when(F.bool_or(F.isnan(c)), F.lit(NAN))
        .when((F.count(d) < F.count(c)) | F.try_sum(d).isNull(), F.round(F.avg(c), digits))
        .otherwise(F.round(F.try_divide(F.try_sum(d), F.count(d)), digits).cast("double"))
    )


def exact_sum(c: str | Column, digits: int = 2) -> Column:
    """Aggregate: sum of the non-NULL values, exact, rounded half-up; NaN if any is NaN."""
    c = _c(c)
    d = c.try_cast(SUM_DECIMAL)
    return (
        F.when(F.bool_or(F.isnan(c)), F.lit(NAN))
        .when((F.count(d) < F.count(c)) | F.try_sum(d).isNull(), F.round(F.sum(c), digits))
        .otherwise(F.round(F.try_sum(d), digits).cast("double"))
    )


def rounded_extreme(c: str | Column, which: str = "min", digits: int = 2) -> Column:
    """Aggregate: min or max rounded half-up from the shortest decimal; NaN if any is NaN."""
    c = _c(c)
    agg = F.min(c) if which == "min" else F.max(c)
    return F.when(F.bool_or(F.isnan(c)), F.lit(NAN)).otherwise(F.round(agg, digits))


def rounded_stddev(c: str | Column, digits: int = 2) -> Column:
    """Aggregate: sample standard deviation rounded to ``digits``; NULL below two values.

    A square root has no exact decimal value, so it is taken in double precision
    from Spark's numerically stable moment aggregate; its rounding is only open to
    question within 1e-12 of a half cent.
    """
    c = _c(c)
    return F.when(F.bool_or(F.isnan(c)), F.lit(NAN)).otherwise(F.round(F.stddev_samp(c), digits))


def half_up_percent(part: str | Column, whole: str | Column) -> Column:
    """``round_half_up(100 * part / whole, 2)`` for non-negative counts, in integer arithmetic."""
    p, w = _c(part).cast("long"), _c(whole).cast("long")
    a, b = p * 20000 + w, w * 2
    # (a - a mod b) is an exact multiple of b, so the decimal quotient is exact.
    whole_cents = ((a - F.pmod(a, b)).cast("decimal(38,0)") / b.cast("decimal(38,0)")).cast("long")
    return F.when(w > 0, whole_cents / F.lit(100.0))


# Partial aggregates of a mean or a sum, so that a report can be built per raw
# label and merged per normalized label without touching the rows twice.

def mean_parts(prefix: str, c: str | Column) -> list[Column]:
    """Mergeable partial aggregates of a mean/sum of ``c`` (see :func:`finish_mean`)."""
    c = _c(c)
    d = c.try_cast(SUM_DECIMAL)
    return [
        F.try_sum(d).alias(f"{prefix}__dsum"),
        F.when(F.try_sum(d).isNull(), 0).otherwise(F.count(d)).alias(f"{prefix}__dn"),
        F.sum(c).alias(f"{prefix}__fsum"),
        F.count(c).alias(f"{prefix}__n"),
        F.bool_or(F.isnan(c)).alias(f"{prefix}__nan"),
    ]


def merge_parts(prefix: str) -> list[Column]:
    """Aggregates that merge :func:`mean_parts` columns of many groups into one."""
    return [
        F.try_sum(f"{prefix}__dsum").alias(f"{prefix}__dsum"),
        F.when(F.try_sum(f"{prefix}__dsum").isNull(), 0).otherwise(F.sum(f"{prefix}__dn")).alias(f"{prefix}__dn"),
        F.sum(f"{prefix}__fsum").alias(f"{prefix}__fsum"),
        F.sum(f"{prefix}__n").alias(f"{prefix}__n"),
        F.bool_or(f"{prefix}__nan").alias(f"{prefix}__nan"),
    ]


def finish_mean(prefix: str, digits: int = 2) -> Column:
    dsum, dn, fsum, n = (F.col(f"{prefix}__{s}") for s in ("dsum", "dn", "fsum", "n"))
    return (
        F.when(F.col(f"{prefix}__nan"), F.lit(NAN))
        .when(dn < n, F.round(F.try_divide(fsum, n), digits))
        .otherwise(F.round(F.try_divide(dsum, dn), digits).cast("double"))
    )


def finish_sum(prefix: str, digits: int = 2) -> Column:
    dsum, dn, fsum, n = (F.col(f"{prefix}__{s}") for s in ("dsum", "dn", "fsum", "n"))
    return (
        F.when(F.col(f"{prefix}__nan"), F.lit(NAN))
        .when(dn < n, F.round(fsum, digits))
        .otherwise(F.round(dsum, digits).cast("double"))
    )
