"""Global row positions and equal-count tiles without a single-partition window.

``NTILE`` over a whole table makes Spark move every row into one task. Here a
row's position in the global order is built from three small tables instead:

1. a fixed number of approximate quantile boundaries of the sort key (a
   constant-size array) assigns each row to an ordered *range*;
2. rows are counted per cell ``(range, key, salt)``, where the salt is a hash
   of the whole row, so a key held by a third of all rows still splits into
   many cells;
3. running sums give each cell's first position: within a range over its
   cells, and across ranges over at most ``ranges + 1`` totals.

The rows then join their cell on its keys and number themselves inside it.
Every step is a partial aggregate, a join or a window over bounded groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_positions(df: DataFrame, order_col: str, name: str = "position", nulls_first: bool = True,
                     ranges: int = 64, salts: int = 32) -> DataFrame:
    """Adds ``name``: the 1-based position of each row in ascending ``order_col``.

    NULLs come first (or last). Equal keys take consecutive positions in an
    arbitrary but repeatable order; identical rows get distinct positions.
    Also adds ``_rows``, the total row count. The quantile boundaries are
    fetched once, as a constant-size array, so that every use of the plan sees
    the same ranges; ``df`` is therefore read twice and is best a stored or
    cheap table.
    """
    key = F.col(order_col)
    fractions = [i / ranges for i in range(1, ranges)]
    bounds = df.agg(F.percentile_approx(key.cast("double"), fractions, 10000).alias("b")).first()["b"] or []
    bounds = sorted({float(b) for b in bounds})
    null_range = -1 if nulls_first else len(bounds) + 1
    bound_arr = F.array(*[F.lit(b) for b in bounds]) if bounds else F.array().cast("array<double>")
    rng = F.when(key.isNull(), F.lit(null_range)).otherwise(
        F.size(F.filter(bound_arr, lambda b: b < key.cast("double"))))
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salts))
    tagged = df.withColumn("_rng", rng).withColumn("_salt", salt)

    cells = tagged.groupBy("_rng", order_col, "_salt").agg(F.count(F.lit(1)).alias("_cnt"))
    in_range = Window.partitionBy("_rng").orderBy(F.col(order_col).asc_nulls_first(), "_salt")
    cells = cells.withColumn("_off_in_range", F.sum("_cnt").over(
        in_range.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_cnt"))
    totals = cells.groupBy("_rng").agg(F.sum("_cnt").alias("_range_rows"))
    across = Window.orderBy("_rng")
    totals = (totals
              .withColumn("_range_off", F.sum("_range_rows").over(
                  across.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_range_rows"))
              .withColumn("_rows", F.sum("_range_rows").over(
                  Window.orderBy("_rng").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))))
    cells = cells.join(F.broadcast(totals.select("_rng", "_range_off", "_rows")), "_rng")
    cells = cells.select("_rng", order_col, "_salt",
                         (F.col("_range_off") + F.col("_off_in_range")).alias("_first"), "_rows")

    t, c = tagged.alias("_t"), cells.alias("_c")
    cond = ((F.col("_t._rng") == F.col("_c._rng")) & F.col(f"_t.{order_col}").eqNullSafe(F.col(f"_c.{order_col}"))
            & (F.col("_t._salt") == F.col("_c._salt")))
    joined = t.join(c, cond, "inner").select(
        *[F.col(f"_t.{col}") for col in tagged.columns], F.col("_c._first"), F.col("_c._rows"))
    inside = Window.partitionBy("_rng", order_col, "_salt").orderBy(
        F.xxhash64(*[F.col(c) for c in df.columns], F.lit(7)))
    out = joined.withColumn(name, F.col("_first") + F.row_number().over(inside))
    return out.drop("_rng", "_salt", "_first")


def tile_of_position(position: Column, rows: Column, n: int) -> Column:
    """Equal-count tile of a 1-based position among ``rows`` rows in ``n`` tiles.

    The first ``rows % n`` tiles hold one row more, as SQL ``NTILE`` does:
    43 rows in 20 tiles give tiles 1 to 3 three rows each.
    """
    q = F.floor(rows / n).cast("long")
    r = (rows % n).cast("long")
    big = r * (q + 1)
    return F.when(position <= big, F.floor((position - 1) / (q + 1)) + 1).otherwise(
        r + F.floor((position - big - 1) / F.greatest(q, F.lit(1))) + 1).cast("int")


def global_ntile(df: DataFrame, n: int, order_col: str, name: str = "tile", nulls_first: bool = True,
                 ranges: int = 64, salts: int = 32) -> DataFrame:
    """Adds ``name``: the equal-count tile (1..n) of each row by ascending ``order_col``.

    Fewer than ``n`` rows give tiles 1..rows. Tiles never decrease along the
    order; rows with equal keys may fall in two adjacent tiles.
    """
    pos = global_positions(df, order_col, "_pos", nulls_first, ranges, salts)
    return pos.withColumn(name, tile_of_position(F.col("_pos"), F.col("_rows"), n)).drop("_pos", "_rows")
