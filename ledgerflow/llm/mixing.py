"""Mix document sources to target weights along a changing curriculum.

Each source gets a share of the training words. Its weight changes over the
training run; the integral of that schedule is the source's cumulative demand,
and inverting it gives the position at which each document is due.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import checkpointed

WHITE_SPACE = " \t\n\x0b\f\r"


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _cycled(values: list[float], rank: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), (rank % len(values) + 1).cast("int"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], total: float, max_repeats: int) -> DataFrame:
    """Words to take from each source: ``__source``, ``source_size``, ``rank``, ``target``.

    ``total`` times all words are shared by weight. A source gives at most
    ``max_repeats`` times its size; what it can't give is shared by the others. So a
    common level exists with target = min(limit, level * weight): in the order of
    limit / weight, sources are at their limit up to the first whose share is below it.
    """
    by_name, by_ratio = Window.orderBy("__source"), Window.orderBy("__ratio", "rank")
    sources = sizes.groupBy("__source").agg(F.sum("size").alias("source_size"))
    sources = sources.select("*", (F.row_number().over(by_name) - 1).alias("rank"))
    sources = sources.select("*", _cycled(list(map(float, weights)), F.col("rank")).alias("__weight"), (F.col("source_size") * max_repeats).alias("__limit"))
    sources = sources.select("*", (F.col("__limit") / F.col("__weight")).alias("__ratio"))
    everyone = by_ratio.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = F.coalesce(F.sum("__limit").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("__weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    sources = sources.select("*", ((F.sum("source_size").over(everyone) * total - before) / left).alias("__level"))
    free = F.when(F.col("__ratio") > F.col("__level"), F.struct("__ratio", "rank", "__level"))
    level = F.min(free).over(everyone)["__level"]
    target = F.least(F.col("__limit").cast("double"), F.coalesce(level * F.col("__weight"), F.col("__limit").cast("double")))
    return sources.select("__source", "source_size", "rank", target.alias("target"))


def due(share: Column, start: Column, end: Column) -> Column:
    """When a source has given ``share`` of its words, if its weight moves from ``start`` to ``end``.

    The weight's integral up to time t is start*t + (end-start)*t*t/2; this solves it for t.
    """
    return share * (start + end) / (start + F.sqrt(start * start + (end * end - start * start) * share))


def mix(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = (3, 1, 2),
    ramps: tuple[tuple[float, float], ...] = ((2, 1), (1, 1), (1, 2)),
    total: float = 1.5,
    max_repeats: int = 2,
    buckets: int = 4096,
) -> DataFrame:
    """All documents with what the mix takes of them and when.

    Adds ``size`` (words), ``source_size``, ``target`` (words to take from the source),
    ``taken`` (words taken, repeats counted) and ``positions`` (one for each time the
    document is used, from 0 at the start of training to 1 at its end). Columns of
    ``docs`` with these names are replaced. ``weights`` and ``ramps`` (weight at the
    start and end of training) go to the sources in the order of their names, null
    last, and repeat.

    A source's documents are queued in an order fixed by a hash of their ids, once per
    repeat, and taken until the target is met; of the one at the boundary only the
    first ``taken`` words count. Empty and null texts have size 0 and aren't taken;
    repeated rows each have their own place; an empty table gives an empty mix.

    A source may hold most rows: its queue is summed in ``buckets`` hash ranges, so no
    task gets a whole source.
    """
    added = ["size", "source_size", "target", "taken", "positions"]
    source = F.col(source_col).cast("string")
    key = F.xxhash64(F.col(doc_id), F.col("size"))
    sized = docs.withColumn("size", word_count(F.col(text_col))).withColumns(
        {
            # A leading digit puts null after every name and keeps it apart from ''.
            "__source": F.when(source.isNull(), "1").otherwise(F.concat(F.lit("0"), source)),
            "__key": key,
            "__bucket": F.pmod(key, F.lit(buckets)),
        }
    )
    sums = checkpointed(sized.groupBy("__source", "__bucket").agg(F.sum("size").alias("size")))
    earlier = Window.partitionBy("__source").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("__source", "__bucket", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("__offset"))
    offsets = offsets.join(source_targets(sums, weights, total, max_repeats), "__source")

    queue = Window.partitionBy("__source", "__bucket").orderBy("__key", doc_id, "size").rowsBetween(Window.unboundedPreceding, 0)
    kept = [c for c in docs.columns if c not in added]
    placed = sized.join(offsets, ["__source", "__bucket"]).select(
        *kept, "size", "source_size", "target", "rank", (F.col("__offset") + F.sum("size").over(queue) - F.col("size")).alias("__start")
    )
    start, end = (_cycled([float(r[k]) for r in ramps], F.col("rank")) for k in (0, 1))
    starts = [F.col("__start") + n * F.col("source_size") for n in range(max_repeats)]
    words = [F.greatest(F.lit(0), F.least(F.col("size"), F.round("target").cast("long") - s)) for s in starts]
    positions = [F.when(w > 0, due(F.least(s / F.col("target"), F.lit(1.0)), start, end)) for w, s in zip(words, starts, strict=True)]
    return placed.select(
        *kept, "size", "source_size", "target", sum(words[1:], words[0]).alias("taken"), F.array_compact(F.array(*positions)).alias("positions")
    )


def training_order(mixed: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """The documents of a mix in the order of training: a row for each use, with its ``position``."""
    return mixed.select(*[c for c in mixed.columns if c not in ("positions", "position")], F.explode("positions").alias("position")).orderBy("position", doc_id)
