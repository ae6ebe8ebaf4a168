"""Generic relational operators: three-way join, first row per key, occurrence
numbers and a null-safe two-way split."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window


@dataclass
class ThreeWay:
    """Left-only rows, matched pairs and right-only rows of one join."""

    left_only: DataFrame
    matched: DataFrame
    right_only: DataFrame


def three_way_join(left: DataFrame, right: DataFrame, left_on: list[str], right_on: list[str],
                   suffix: str = "_R", nulls_match: bool = False) -> ThreeWay:
    """Join on one or more keys and return (left-only, matched, right-only).

    Duplicate keys multiply matched rows. Right columns whose names collide with
    left ones get ``suffix``. Null keys never match unless ``nulls_match``.
    """
    if len(left_on) != len(right_on):
        raise ValueError("left_on and right_on must name the same number of keys")
    renamed = {c: (c + suffix if c in left.columns else c) for c in right.columns}
    r = right.select(*[F.col(c).alias(n) for c, n in renamed.items()])
    conds = []
    for lk, rk in zip(left_on, right_on):
        a, b = left[lk], r[renamed[rk]]
        conds.append(a.eqNullSafe(b) if nulls_match else a == b)
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    matched = left.join(r, cond, "inner")
    left_only = left.join(r, cond, "left_anti")
    right_only = r.join(left, cond, "left_anti").select(
        *[F.col(n).alias(c) for c, n in renamed.items()]
    )
    return ThreeWay(left_only, matched, right_only)


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join on equally named key columns where null equals null (a null period is
    a group of its own); the result has one copy of each key column."""
    renamed = right.select(
        *[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns]
    )
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, how)
    others = [c for c in joined.columns if c not in keys and not c.startswith("_r_")]
    if how in ("left", "inner"):
        key_cols = [F.col(k) for k in keys]
    else:
        key_cols = [F.coalesce(F.col(k), F.col(f"_r_{k}")).alias(k) for k in keys]
    return joined.select(*key_cols, *others)


def null_safe_split(df: DataFrame, predicate: Column) -> tuple[DataFrame, DataFrame]:
    """(rows where predicate is true, all other rows, null included)."""
    p = F.coalesce(predicate, F.lit(False))
    return df.where(p), df.where(~p)


def first_row_per_key(df: DataFrame, key: str, order: str, columns: list[str]) -> DataFrame:
    """One row per non-null ``key``: the values of the row with the smallest
    ``order``, nulls included. A grouped min-by, so partial aggregation merges a
    hot key before the shuffle."""
    picked = F.min_by(F.struct(*[F.col(c) for c in [order, *columns]]), F.col(order)).alias("_first")
    out = df.where(F.col(key).isNotNull()).groupBy(key).agg(picked)
    return out.select(key, *[F.col(f"_first.{c}").alias(c) for c in [order, *columns]])


def _group_surrogates(columns: list[str], prefix: str) -> dict[str, Column]:
    """Non-null stand-ins for possibly null key columns: (is null, value as text).

    Equal for equal values and for two nulls, different otherwise, so plain
    equality on them is null-safe equality on the originals. Joining on the same
    columns a window partitioned by lets Spark reuse that partitioning instead of
    shuffling again.
    """
    out = {}
    for i, c in enumerate(columns):
        out[f"{prefix}n{i}"] = F.col(c).isNull()
        out[f"{prefix}v{i}"] = F.coalesce(F.col(c).cast(T.StringType()), F.lit(""))
    return out


def occurrence_number(df: DataFrame, group: list[str], first_order: str, second_order: str,
                      tie_break: str | None = None, null_gives_null: tuple[str, ...] = (),
                      chunk_width: int = 1 << 20, out: str = "occurrence") -> DataFrame:
    """Number the rows of each group 0..n-1 in order of (first_order, second_order,
    tie_break nulls first). Null group values form their own group, except that
    rows with a null in a ``null_gives_null`` column get a null number.

    Skew-safe: rows are cut into chunks of ``second_order // chunk_width``
    (``second_order`` is an integer position such as row_no) and numbered within
    (group, first_order, chunk) by a window, so a group holding a large share of
    all rows is spread over many tasks and no window spans a whole group. Each
    chunk's offset is the running sum of the sizes of the chunks before it,
    computed over the small table of chunk sizes (counted with a map-side partial
    aggregate). The rows are shuffled once: the offsets are joined back on the
    window's own partition keys, so only the small offset table moves.
    """
    gkeys = _group_surrogates(group, "_g")
    fkeys = _group_surrogates([first_order], "_f")
    # A null position sorts first, so it gets a chunk before every other.
    chunk = F.coalesce(F.floor(F.col(second_order) / F.lit(chunk_width)).cast(T.LongType()), F.lit(-1))
    staged = df.withColumns({**gkeys, **fkeys, "_chunk": chunk})
    part = [*gkeys, *fkeys, "_chunk"]
    order_cols = [F.col(second_order).asc()]
    if tie_break:
        order_cols.append(F.col(tie_break).asc_nulls_first())
    within = Window.partitionBy(*part).orderBy(*order_cols)
    local = staged.withColumn("_local", F.row_number().over(within) - 1)
    # Orders by the rank's surrogates: null first, then the rank's own order.
    running = Window.partitionBy(*gkeys).orderBy(
        F.col("_fn0").desc(), F.col("_first"), "_chunk"
    ).rowsBetween(Window.unboundedPreceding, -1)
    sizes = staged.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"), F.first(first_order).alias("_first"))
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(running), F.lit(0))).drop("_n", "_first")
    joined = local.join(offsets, part, "inner")
    number = F.col("_local") + F.col("_offset")
    if null_gives_null:
        any_null = None
        for g in null_gives_null:
            c = F.col(g).isNull()
            any_null = c if any_null is None else any_null | c
        number = F.when(~any_null, number)
    return joined.withColumn(out, number.cast(T.IntegerType())).drop(*gkeys, *fkeys, "_chunk", "_local", "_offset")


def occurrence_number_window(df: DataFrame, group: list[str], order: list[Column],
                             out: str = "occurrence") -> DataFrame:
    """Plain window form of ``occurrence_number`` for inputs known to have small
    groups; null group keys get null."""
    w = Window.partitionBy(*group).orderBy(*order)
    any_null = None
    for g in group:
        c = F.col(g).isNull()
        any_null = c if any_null is None else any_null | c
    return df.withColumn(out, F.when(~any_null, F.row_number().over(w) - 1).cast(T.IntegerType()))
