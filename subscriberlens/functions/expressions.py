"""Column helpers whose semantics are easy to get wrong.

All of them are plain Spark expressions, so they stay inside whole-stage code
generation and aggregate partially before any shuffle.
"""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_distinct_with_null(c: str | Column) -> Column:
    """Distinct count in which a missing value counts as one more value.

    This is how an in-memory data frame counts distinct values: 5, 5, 7, NULL
    gives 3, where SQL's ``COUNT(DISTINCT)`` gives 2. Written as the SQL count
    plus a NULL indicator, so a single distinct column needs no ``Expand``.
    """
    c = _col(c)
    return F.count_distinct(c) + F.max(F.when(c.isNull(), F.lit(1)).otherwise(F.lit(0))).cast("long")


def count_distinct_if(c: str | Column, cond: Column) -> Column:
    """Distinct non-NULL values among rows where ``cond`` is true."""
    return F.count_distinct(F.when(cond, _col(c)))


def if_else_strict(cond: Column, yes, no) -> Column:
    """``ifelse`` of R: a NULL condition gives NULL instead of the ``no`` branch."""
    return F.when(cond, yes).when(~cond, no)


def case_when(branches: list[tuple[Column, object]], default=None) -> Column:
    """Searched CASE. A NULL condition falls through; no default gives NULL."""
    expr = None
    for cond, value in branches:
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    if default is not None:
        expr = expr.otherwise(default)
    return expr


def recode(c: str | Column, mapping: Mapping[str, str], default: str) -> Column:
    """Maps exact values to labels with a catch-all; NULL stays NULL."""
    c = _col(c)
    expr = None
    for key, label in mapping.items():
        expr = F.when(c == key, F.lit(label)) if expr is None else expr.when(c == key, F.lit(label))
    expr = F.when(c.isNotNull(), F.lit(default)) if expr is None else expr.when(c.isNotNull(), F.lit(default))
    return expr


def fill_default(c: str | Column, default, blank: bool = False) -> Column:
    """Replaces NULL, and with ``blank`` also the empty string, by ``default``."""
    c = _col(c)
    if blank:
        c = F.nullif(c, F.lit(""))
    return F.coalesce(c, F.lit(default))


def is_missing(c: str | Column, blank: bool = True) -> Column:
    """True for NULL and, with ``blank``, for the empty string. Never NULL."""
    c = _col(c)
    return c.isNull() | (c == "") if blank else c.isNull()


def is_blank(c: str | Column) -> Column:
    """True for NULL and for text that is empty or only spaces. Never NULL."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == "")


WHITESPACE = " \t\n\r\f\v"


def is_blank_trimmed(c: str | Column) -> Column:
    """True for NULL or text that is empty after trimming white space."""
    c = _col(c)
    return c.isNull() | (F.trim(c, F.lit(WHITESPACE)) == "")


def in_list_or_false(c: str | Column, values) -> Column:
    """Membership that gives false, not NULL, for a missing input."""
    return F.coalesce(_col(c).isin(list(values)), F.lit(False))


def percent_label(c: str | Column) -> Column:
    """A percentage as text with at most one decimal and no trailing ``.0``.

    45.0 gives ``45%`` and 33.3 gives ``33.3%``.
    """
    return F.concat(F.call_function("format_number", _col(c), F.lit("0.#")), F.lit("%"))


def round_half_even(c: str | Column, digits: int = 0) -> Column:
    """Rounding with halves to even, as R does: 12.5 gives 12."""
    return F.bround(_col(c), digits)


def round_half_up(c: str | Column, digits: int = 0) -> Column:
    """SQL rounding with halves away from zero: 12.5 gives 13."""
    return F.round(_col(c), digits)


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """Floating-point division that gives NULL instead of failing on zero."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def lower_median(name: str, exact: bool = False, accuracy: int = 10000) -> Column:
    """An observed median of a numeric column, ignoring NULL.

    Exact: the lower median, the smallest value with at least half of the values
    at or below it (1, 2, 3, 10, NULL gives 2), computed by ``percentile_disc``,
    whose buffer holds one count per distinct value and merges partially; for
    groups that may be large, ``operators.quantiles.lower_medians`` gives the
    same value without one buffer per group.
    Approximate: ``percentile_approx``, a mergeable quantile sketch with rank
    error about ``1/accuracy``. Neither interpolates.
    """
    if exact:
        return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{name}`)")
    return F.percentile_approx(F.col(name), 0.5, accuracy)
