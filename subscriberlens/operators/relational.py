"""Join, aggregation and window operators with exact, documented semantics.

Each is a composition of DataFrame operations, so Catalyst still pushes
filters, prunes columns and picks the physical join. Operators never collect
rows to the driver and never gather a whole group into one array.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _as_list(cols) -> list:
    if cols is None:
        return []
    if isinstance(cols, (str, Column)):
        return [cols]
    return list(cols)


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Projection in which a name listed twice is kept once, in first position."""
    seen: list[str] = []
    for c in cols:
        if c not in seen:
            seen.append(c)
    return df.select(*seen)


def null_safe_semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left_semi") -> DataFrame:
    """Semi (or anti) join on ``keys`` in which NULL matches NULL.

    The right keys are renamed first, so both sides may come from the same
    source table.
    """
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys]).distinct()
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys])
    return left.join(r, cond, how)


def join_back(df: DataFrame, summary: DataFrame, keys: Sequence[str], cols: Sequence[str],
              how: str = "inner") -> DataFrame:
    """Attaches ``cols`` of a per-group ``summary`` to every row of ``df`` (NULL keys match NULL).

    With ``how="left"`` rows of groups missing from ``summary`` stay, with NULL ``cols``.
    """
    r = summary.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *cols)
    cond = reduce(lambda a, b: a & b, [df[k].eqNullSafe(r[f"_r_{k}"]) for k in keys])
    return df.join(r, cond, how).select(*[df[c] for c in df.columns], *[r[c] for c in cols])


def guarded_left_join(left: DataFrame, right: DataFrame, on: Sequence[str], guard: Column | None = None) -> DataFrame:
    """Left join whose ``ON`` clause carries extra predicates.

    A left row failing the guard is kept once with NULL right columns, as in
    ``LEFT JOIN ... ON key = key AND guard``. Keys are equal-named on both sides
    and appear once in the output.
    """
    cond = reduce(lambda a, b: a & b, [left[k] == right[k] for k in on])
    if guard is not None:
        cond = cond & guard
    joined = left.join(right, cond, "left")
    return joined.select(*[left[c] for c in left.columns],
                         *[right[c] for c in right.columns if c not in on])


def join_with_suffixes(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner",
                       suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Equi-join that suffixes only the non-key names present on both sides."""
    on = list(on)
    clash = [c for c in left.columns if c in right.columns and c not in on]
    lren = left.withColumnsRenamed({c: c + suffixes[0] for c in clash})
    rren = right.withColumnsRenamed({c: c + suffixes[1] for c in clash})
    return lren.join(rren, on, how)


def exists_flag(left: DataFrame, right: DataFrame, on: Sequence[str], name: str) -> DataFrame:
    """Adds boolean ``name``: whether ``right`` holds a row with the same keys.

    The right side is reduced to its distinct keys first, so the left side is
    never multiplied.
    """
    keys = right.select(*on).distinct().withColumn(name, F.lit(True))
    return left.join(keys, list(on), "left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))


def join_after(left: DataFrame, right: DataFrame, on: str, left_ts: str, right_ts: str) -> DataFrame:
    """Left join, then keep unmatched rows and every match at or after the left time.

    A left row whose matches all precede it is dropped, not kept unmatched:
    the time test runs after the join, not inside it.
    """
    joined = left.join(right, left[on] == right[on], "left")
    keep = right[right_ts].isNull() | (right[right_ts] >= left[left_ts])
    return joined.filter(keep)


def anti_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left rows without an equal key on the right (NULL keys never match)."""
    return left.join(right.select(*on), list(on), "left_anti")


def semi_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left rows with an equal key on the right, each kept once."""
    return left.join(right.select(*on), list(on), "left_semi")


def sum_all(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sums every non-key column, skipping NULL; an all-NULL group gives 0."""
    by = list(by)
    return df.groupBy(*by).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in df.columns if c not in by])


def pivot_wider(df: DataFrame, ids: Sequence[str], names_from: str, values_from: str,
                values: Sequence[str]) -> DataFrame:
    """Long to wide with a fixed list of new columns; absent cells are NULL."""
    return df.groupBy(*ids).pivot(names_from, list(values)).agg(F.first(values_from))


def attach_group_count_distinct(df: DataFrame, by: Sequence[str], col: str, name: str,
                                count_null: bool = True) -> DataFrame:
    """Attaches each group's distinct count of ``col`` by aggregating and joining back.

    A distinct window aggregate would hold the group's whole value set in one
    task; the aggregate pre-combines per partition and the join is null-safe
    on the group keys.
    """
    from ..functions.expressions import count_distinct_with_null

    counter = count_distinct_with_null(col) if count_null else F.count_distinct(col)
    counts = df.groupBy(*by).agg(counter.alias(name))
    return join_back(df, counts, by, [name])


def share_of_total(df: DataFrame, col: str, name: str, by: Sequence[str] = ()) -> DataFrame:
    """Each row's percentage of the total of ``col`` within ``by`` (or overall)."""
    by = list(by)
    if by:
        totals = df.groupBy(*by).agg(F.sum(col).alias("_total"))
        out = join_back(df, totals, by, ["_total"])
    else:
        totals = df.agg(F.sum(col).alias("_total")).withColumn("_one", F.lit(1))
        out = df.withColumn("_one", F.lit(1)).join(F.broadcast(totals), "_one").drop("_one")
    return out.withColumn(name, F.try_divide(F.col(col).cast("double") * 100.0, F.col("_total"))).drop("_total")


def first_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column | str],
                    drop_null_first_key: bool = True) -> DataFrame:
    """The row with the smallest ``order`` per group.

    With ``drop_null_first_key`` rows whose first order key is NULL are removed
    first, so a group whose keys are all NULL disappears, as ``slice_min``
    does. Add tie-breaking keys to make the choice deterministic.
    """
    order = _as_list(order)
    if drop_null_first_key:
        first = F.col(order[0]) if isinstance(order[0], str) else order[0]
        df = df.filter(first.isNotNull())
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def top_n_with_ties(df: DataFrame, by: Sequence[str], col: str, n: int) -> DataFrame:
    """The ``n`` largest ``col`` per group, keeping every row tied with the last."""
    w = Window.partitionBy(*by).orderBy(F.col(col).desc())
    return df.withColumn("_rk", F.rank().over(w)).filter(F.col("_rk") <= n).drop("_rk")


def limit_by_rank(df: DataFrame, by: Sequence[str], order: Sequence[Column | str], n: int,
                  name: str | None = None) -> DataFrame:
    """Keeps rows whose dense rank of ``order`` within ``by`` is at most ``n``.

    Spark plans a per-partition group limit before the window shuffle, so rows
    beyond the first ``n`` order values never leave their task.
    """
    w = Window.partitionBy(*by).orderBy(*_as_list(order))
    rk = name or "_drk"
    out = df.withColumn(rk, F.dense_rank().over(w)).filter(F.col(rk) <= n)
    return out if name else out.drop(rk)
