"""Column expressions shared by the segmentation jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feature categories that are income rather than spending; every other
# category feature is negated before banding so that spending reads positive.
INCOME_FEATURES = ("Income", "Investment Income")

# Totals appended after the category features, in this order.
TOTAL_FEATURES = ("bal_sum", "saved_amount_sum")

# Band words, from the lowest band to the highest.
INVESTMENT_WORDS = ("big loss", "loss", "profit", "big profit")
GENERIC_WORDS = ("negatively big", "negatively small", "small", "big")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NULL where the double is NaN, the value otherwise."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def feature_category(group="category_group", category="category") -> Column:
    """Feature category of a transaction.

    Exactly ``Financials`` splits into ``Income`` (category exactly
    ``income``) and ``Investment Income`` (anything else, NULL included).
    Every other group, NULL included, is kept as stored.
    """
    g, c = _col(group), _col(category)
    fin = g == F.lit("Financials")
    return (
        F.when(fin & c.eqNullSafe(F.lit("income")), F.lit("Income"))
        .when(fin, F.lit("Investment Income"))
        .otherwise(g)
    )


def not_failed(status="status") -> Column:
    """True unless the status is exactly ``Failed``; a NULL status counts."""
    return ~_col(status).eqNullSafe(F.lit("Failed"))


def key_suffix(psid="psid") -> Column:
    """Integer between the first and second ``_`` of the key.

    Without a second ``_`` the whole rest is used. Leading zeros are ignored.
    A key without a valid integer there raises an error, which stops the job.
    """
    token = F.split_part(_col(psid), F.lit("_"), F.lit(2))
    valid = token.rlike(r"^[0-9]{1,18}$")
    return F.when(valid, token.cast("long")).otherwise(
        F.raise_error(F.concat(F.lit("customer key without an integer second token: "),
                               F.coalesce(_col(psid), F.lit("NULL"))))
    ).cast("long")


def round_half_even(c, places: int = 3) -> Column:
    """Round half to even at ``places`` decimals, as NumPy does it.

    NumPy scales, rounds to the nearest even integer and scales back; the
    result differs from a decimal rounding for values whose scaled form is
    not exact. Adding 0.0 turns negative zero into zero.
    """
    scale = float(10 ** places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def signed_for_banding(feature, value, categories: Column | None = None) -> Column:
    """Negate spending category features so that spending reads positive.

    ``categories`` is a boolean column telling whether ``feature`` is a
    category feature (as opposed to a total); by default every feature other
    than the totals is one.
    """
    f, v = _col(feature), _col(value)
    is_category = categories if categories is not None else ~f.isin(*TOTAL_FEATURES)
    return F.when(is_category & ~f.isin(*INCOME_FEATURES), -v).otherwise(v)


def band_index(signed, lo, hi) -> Column:
    """1-based band of a signed value given the feature's ``lo`` and ``hi``.

    Bands are right-closed: 1 for values at or below ``lo/2`` (when negative),
    2 up to and including 0, 3 up to and including ``hi/2``, 4 above.
    """
    s, lo, hi = _col(signed), _col(lo), _col(hi)
    return (
        F.when((s < 0) & (s <= lo / 2), 1)
        .when(s <= 0, 2)
        .when(s <= hi / 2, 3)
        .otherwise(4)
    )


def band_word(feature, index) -> Column:
    """Word of a band: investment words for ``Investment Income``, generic otherwise."""
    f, i = _col(feature), _col(index)
    investment = F.array(*[F.lit(w) for w in INVESTMENT_WORDS])
    generic = F.array(*[F.lit(w) for w in GENERIC_WORDS])
    return F.when(f == F.lit("Investment Income"), F.element_at(investment, i)).otherwise(
        F.element_at(generic, i)
    )


def euclidean(xs: list, ys: list) -> Column:
    """Euclidean distance between two points given as lists of columns."""
    total = None
    for x, y in zip(xs, ys):
        d = _col(x) - _col(y)
        total = d * d if total is None else total + d * d
    return F.sqrt(total)
