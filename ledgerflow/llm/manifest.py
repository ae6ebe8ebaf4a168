"""A Merkle manifest: one root hash vouches for a whole table, and each row has a short proof.

The rows of each group are hashed, and every ``FANOUT`` consecutive hashes are hashed
again until one is left; the groups' hashes are joined to one root the same way. A row's
rank, written in digits of base ``FANOUT``, is its path. Rows are gathered into blocks of
``FANOUT ** LEVELS``; within a block the digits are grouped away one after another, each
node holding its children as nested structs, so a block's proofs unfold from one row
without any join. Blocks are the leaves of the next, ``FANOUT ** LEVELS`` times smaller
tree, whose proofs join theirs by block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import checkpointed

FANOUT, LEVELS = 16, 3
BLOCK = FANOUT**LEVELS
NO_STEPS = "array<struct<before:string,after:string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values, each ``-`` if null, else its byte count, a colon and the value."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def ranked(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """``rows`` with ``rank`` (from 0) within their group and ``n``, the group's size.

    Rows are sorted over all tasks by ranges, so a group may be of any size; each task's
    share of a group is then counted, and starts where the shares before it end.
    """
    spread = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    # Ids rise by one along the rows of a task, and start anew in each.
    placed = checkpointed(spread.withColumn("__id", F.monotonically_increasing_id()).withColumn("__task", F.shiftright("__id", 33)))
    shares = placed.groupBy(F.col(group).alias("__group"), F.col("__task").alias("__share")).agg(F.min("__id").alias("__first"), F.count("*").alias("__size"))
    own = Window.partitionBy("__group")
    before = F.sum("__size").over(own.orderBy("__share")) - F.col("__size")
    shares = shares.select("__group", "__share", (F.col("__first") - before).alias("__start"), F.sum("__size").over(own).alias("n"))
    found = placed.join(shares, F.col(group).eqNullSafe(F.col("__group")) & (F.col("__task") == F.col("__share")))
    return found.select(*rows.columns, (F.col("__id") - F.col("__start")).alias("rank"), "n")


def _joined(children: Column) -> Column:
    return F.array_join(F.transform(children, lambda c: c["digest"]), "")


def _blocks(nodes: DataFrame) -> DataFrame:
    """``group``, ``n``, ``rank`` of each block, its ``digest`` and its nested ``children``.

    ``nodes`` are ``group``, ``n``, ``rank``, ``digest`` and ``row``. All levels of a block
    are grouped in one task after a single shuffle.
    """
    found = nodes.withColumn("block", F.floor(F.col("rank") / BLOCK)).repartition("group", "n", "block")
    inner = ["row"]
    for level in range(LEVELS):
        digit = F.floor(F.col("rank") / FANOUT**level) % FANOUT
        parent = (F.floor(F.col("rank") / FANOUT ** (level + 1)) * FANOUT ** (level + 1)).alias("rank")
        children = F.array_sort(F.collect_list(F.struct(digit.alias("digit"), "digest", *inner)))
        found = found.groupBy("group", "n", "block", parent).agg(children.alias("children"))
        # A group that has one node left is done; its node passes on as it is.
        found = found.withColumn("digest", F.when(F.col("n") > FANOUT**level, F.sha2(_joined(F.col("children")), 256)).otherwise(F.col("children")[0]["digest"]))
        inner = ["children"]
    return found.select("group", "n", F.col("block").alias("rank"), "digest", "children")


def _proofs(blocks: DataFrame) -> DataFrame:
    """``row``, ``ends`` and ``steps`` of every leaf: the hashes before and after it at each level, lowest first.

    ``blocks`` also have ``above``, the steps that follow their own, and ``ends``, the hashes that these lead to.
    """
    found = blocks.withColumnRenamed("above", "steps")
    for level in reversed(range(LEVELS)):
        found = found.select("n", "ends", "steps", "children", F.explode("children").alias("child"))
        part = lambda keep: _joined(F.filter("children", keep))
        step = F.struct(part(lambda c: c["digit"] < F.col("child.digit")).alias("before"), part(lambda c: c["digit"] > F.col("child.digit")).alias("after"))
        steps = F.when(F.col("n") > FANOUT**level, F.concat(F.array(step), "steps")).otherwise(F.col("steps"))
        found = found.select("n", "ends", steps.alias("steps"), "child.*")
    return found.select("row", "ends", "steps")


def _tops(blocks: DataFrame) -> DataFrame:
    """``group``, ``rank``, ``top`` and ``above`` of each block: the last hash of its group, and the steps there."""
    alone = blocks.where(F.col("n") <= BLOCK).select("group", "rank", F.col("digest").alias("top"), F.array().cast(NO_STEPS).alias("above"))
    several = blocks.where(F.col("n") > BLOCK)
    if several.isEmpty():
        return alone
    above = trees(several.select("group", F.ceil(F.col("n") / BLOCK).alias("n"), "rank", "digest", F.struct("group", "rank").alias("row")))
    return alone.union(above.select("row.*", "ends.top", "steps"))


def _unfolded(blocks: DataFrame, ends: DataFrame, *hashes: str) -> DataFrame:
    """Proofs of all leaves of ``blocks``, given the ``above`` steps and last ``hashes`` of each block."""
    ends = ends.select(F.col("group").alias("__group"), F.col("rank").alias("__rank"), "above", F.struct(*hashes).alias("ends"))
    return _proofs(blocks.join(ends, F.col("group").eqNullSafe(F.col("__group")) & (F.col("rank") == F.col("__rank"))))


def trees(nodes: DataFrame) -> DataFrame:
    """``row``, ``ends.top`` and ``steps`` of every node, one tree for each group.

    ``nodes`` are ``group``, ``n`` (the group's size), ``rank`` in the group, ``digest`` and
    ``row`` (a struct that is passed through).
    """
    blocks = checkpointed(_blocks(nodes))
    return _unfolded(blocks, _tops(blocks), "top")


def manifest(leaves: DataFrame, group: str, *order: str) -> DataFrame:
    """``leaves`` with ``subroot`` (of their group), ``root`` and ``proof``, the steps from leaf to root.

    ``leaves`` hold a ``leaf`` digest; all other columns are passed through. They stand in
    the order of the ``order`` columns, null first, then of their digest, so repeated rows
    each get a place. Groups are ordered by ``group``, null first; null is a group of its
    own. An empty table gives an empty manifest.
    """
    keys = [F.col(c).alias(f"order{k}") for k, c in enumerate(order)]
    rows = leaves.select(F.struct(*leaves.columns).alias("row"), F.col(group).alias("group"), F.col("leaf").alias("digest"), *keys)
    nodes = ranked(rows, "group", *[f"order{k}" for k in range(len(order))], "digest")
    blocks = checkpointed(_blocks(nodes))
    tops = checkpointed(_tops(blocks))
    subroots = tops.groupBy("group").agg(F.first("top").alias("digest")).withColumn("all", F.lit(0))
    roots = trees(ranked(subroots, "all", "group").select(F.col("all").alias("group"), "n", "rank", "digest", F.struct("group").alias("row")))
    roots = roots.select(F.col("row.group").alias("__group"), F.col("ends.top").alias("root"), "steps")
    ends = tops.join(roots, F.col("group").eqNullSafe(F.col("__group")))
    ends = ends.select("group", "rank", "top", "root", F.concat("above", "steps").alias("above"))
    return _unfolded(blocks, ends, "top", "root").select("row.*", F.col("ends.top").alias("subroot"), "ends.root", F.col("steps").alias("proof"))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to by ``proof``: the manifest's root, if the row is unchanged."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def siblings_digest(proof: Column) -> Column:
    """One hash of all hashes in ``proof``."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), ""), 256)
