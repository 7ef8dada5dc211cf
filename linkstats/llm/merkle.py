"""A Merkle tree over a dataset, with a proof for every row.

Each row's digest is a leaf. Leaves of one tree (say, one source) are cut into
parts of ``FANOUT`` to the third, and each part hashes its own subtree. The
parts then swap roots as in a butterfly: in every round, groups of ``FANOUT``
aligned blocks of parts exchange them, and every part hashes the next ancestor
for itself. That repeats some hashing of a few digests, and in return every part
knows its way to the root once the rounds are over; nothing has to be
handed down again. A round moves a digest for each part and block, never rows.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkstats.session import new_folder, written

FANOUT = 16
#: How many leaves a part holds: a power of the fanout.
PART_SIZE = FANOUT**3
STEPS = "array<struct<left:string,right:string>>"


def leaf_of(*columns: Column | str) -> Column:
    """The SHA-256 of a row: each value as its length in bytes, ``:`` and itself, and ``-`` for null."""
    values = (F.col(c) if isinstance(c, str) else c for c in columns)
    texts = (value.cast("string") for value in values)
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")) for text in texts)), 256)


def siblings(steps: Column | str) -> Column:
    """The digests beside the way from a leaf to the root, level by level and from left to right, as one text."""
    return F.aggregate(steps, F.lit(""), lambda text, step: F.concat(text, step.left, step.right))


def folded_root(leaf: Column | str, steps: Column | str) -> Column:
    """The root that follows from a leaf and the digests beside its way up; another leaf gives another root."""
    return F.aggregate(steps, F.col(leaf) if isinstance(leaf, str) else leaf, lambda digest, step: F.sha2(F.concat(step.left, digest, step.right), 256))


def _placed(leaves: DataFrame, order: list[str], part_size: int, folder: str) -> DataFrame:
    """Add each leaf's ``place`` in its tree, counted from 0, its ``part``, and the tree's ``size``, without gathering a tree.

    Leaves are sorted in ranges. How many of a tree lie in earlier ranges is summed
    up over one number for each range.
    """
    in_order = leaves.repartitionByRange("tree", order[0]).sortWithinPartitions("tree", *order)
    numbered = in_order.withColumn("row", F.monotonically_increasing_id()).withColumn("range", F.shiftright("row", 33))
    numbered = written(numbered, f"{folder}/leaves")
    upwards = Window.partitionBy("tree").orderBy("range")
    ranges = numbered.groupBy("tree", "range").agg(F.count("*").alias("n"), F.min("row").alias("first"))
    before = F.sum("n").over(upwards) - F.col("n")
    ranges = ranges.select("tree", "range", (before - F.col("first")).alias("shift"), F.sum("n").over(Window.partitionBy("tree")).alias("size"))
    placed = numbered.join(ranges, ["tree", "range"]).withColumn("place", F.col("row") + F.col("shift"))
    return placed.withColumn("part", F.expr(f"place div {part_size}")).drop("row", "range", "shift")


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _levels(leaves: list[str], size: int, part_size: int) -> list[list[str]]:
    """The nodes of a part's subtree, from its leaves up to its one root; a tree of several parts gives all of them the same height."""
    found, width = [leaves], 1
    while width < min(size, part_size):
        below, width = found[-1], width * FANOUT
        found.append([digest("".join(below[i : i + FANOUT])) for i in range(0, len(below), FANOUT)])
    return found


def _swapped(parts: DataFrame, folder: str) -> DataFrame:
    """``tree, part, root`` and the ``steps`` to it, from the roots of all parts, by butterfly exchange."""
    parts = written(parts.withColumn("steps", F.array().cast(STEPS)), f"{folder}/parts")
    width, most = 1, parts.agg(F.max("n_parts")).first()[0] or 0
    while width < most:
        group = width * FANOUT
        block = F.expr(f"cast(part div {width} % {FANOUT} as int)")
        # The last block may hold fewer parts than the others: its parts then serve several of each.
        own = F.col("part") % width
        held = F.least(F.lit(width), F.col("n_parts") - (F.col("part") - own))
        served = F.explode(F.sequence(own, F.lit(width - 1), held))
        sent = parts.where(F.col("n_parts") > width).select("tree", "part", "n_parts", "root", block.alias("block"), served.alias("served"))
        to = F.col("part") - F.col("part") % group + F.col("served")
        sent = sent.select("tree", "n_parts", F.struct("block", "root").alias("root"), F.explode(F.sequence(to, to + group - width, F.lit(width))).alias("part"))
        roots = sent.where("part < n_parts").groupBy("tree", "part").agg(F.sort_array(F.collect_list("root")).alias("roots"))

        def joined(roots: Column) -> Column:
            return F.array_join(F.transform(roots, lambda root: root.root), "")

        left, right = (joined(F.filter("roots", side)) for side in (lambda root: root.block < block, lambda root: root.block > block))
        climbed = F.concat("steps", F.array(F.struct(left.alias("left"), right.alias("right"))))
        known = F.col("roots").isNotNull()
        parts = parts.join(roots, ["tree", "part"], "left").select(
            "tree",
            "part",
            "n_parts",
            F.when(known, F.sha2(joined(F.col("roots")), 256)).otherwise(F.col("root")).alias("root"),
            F.when(known, climbed).otherwise(F.col("steps")).alias("steps"),
        )
        width = group
        parts = written(parts, f"{folder}/blocks-{width}")
    return parts


def _parts(placed: DataFrame, part_size: int, folder: str) -> DataFrame:
    """Every part of the trees, with the ``root`` of its tree and the ``steps`` from the part to it."""

    def top(group: pa.Table) -> pa.Table:
        group = group.sort_by("place")
        size = group["size"][0].as_py()
        root = _levels(group["leaf"].to_pylist(), size, part_size)[-1]
        return pa.table({"tree": group["tree"][:1], "part": group["part"][:1], "n_parts": pa.array([-(-size // part_size)], pa.int64()), "root": root})

    leaves = placed.select("tree", "part", "place", "size", "leaf")
    return _swapped(leaves.groupBy("tree", "part").applyInArrow(top, "tree string, part long, n_parts long, root string"), folder)


def _proved(placed: DataFrame, parts: DataFrame, part_size: int, columns: list[str], roots: list[str]) -> DataFrame:
    """The ``columns`` of all leaves, the ``roots`` that their part knows, and the ``steps`` from leaf to root."""

    def prove(rows: pa.Table, part: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        levels = _levels(rows["leaf"].to_pylist(), rows["size"][0].as_py(), part_size)
        upper, steps = part["steps"][0].as_py(), []
        for place in range(rows.num_rows):
            own = []
            for level in levels[:-1]:
                start = place - place % FANOUT
                own.append({"left": "".join(level[start:place]), "right": "".join(level[place + 1 : start + FANOUT])})
                place //= FANOUT
            steps.append(own + upper)
        step = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
        found = [*(rows[name] for name in columns), *(pa.repeat(part[root][0], rows.num_rows) for root in roots), pa.array(steps, step)]
        return pa.table(found, names=[*columns, *roots, "steps"])

    kinds = [f"`{name}` {placed.schema[name].dataType.simpleString()}" for name in columns] + [f"{root} string" for root in roots]
    return placed.groupBy("tree", "part").cogroup(parts.groupBy("tree", "part")).applyInArrow(prove, f"{', '.join(kinds)}, steps {STEPS}")


def dataset_proofs(documents: DataFrame, *further: Column, part_size: int = PART_SIZE) -> DataFrame:
    """``doc_id, leaf, subroot, root`` and ``steps`` of every document, and any ``further`` columns made from it.

    Each source has a tree over its documents in the order of ``doc_id``, with
    ``subroot`` on top; the subroots, in the order of the sources' UTF-8 bytes,
    are the leaves of the dataset's tree. While a level has several nodes, every
    ``FANOUT`` in a row are hashed into one, and so are those left at its end, even
    if that is one. ``steps`` hold the digests beside the way from the leaf to ``root``.

    Nulls come first, both as ID and as source. Rows that repeat an ID are ordered by
    their digest. Columns other than ``doc_id, source, lang, n_chars, text`` are
    ignored, and an empty table gives an empty result.
    """
    folder = new_folder(documents.sparkSession, "merkle")
    source = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    leaves = documents.select(source.alias("tree"), "doc_id", leaf_of("doc_id", "source", "lang", "n_chars", "text").alias("leaf"), *further)
    columns = [name for name in leaves.columns if name != "tree"]
    placed = _placed(leaves, ["doc_id", "leaf"], part_size, f"{folder}/documents")
    parts = _parts(placed, part_size, f"{folder}/documents")

    subroots = parts.where("part = 0").select(F.lit("").alias("tree"), F.col("tree").alias("source"), F.col("root").alias("leaf"))
    sources = _placed(subroots, ["source"], part_size, f"{folder}/sources")
    sources = _proved(sources, _parts(sources, part_size, f"{folder}/sources"), part_size, ["source"], ["root"])
    above = sources.select(F.col("source").alias("tree"), F.col("root").alias("top"), F.col("steps").alias("above"))
    parts = parts.join(written(above, f"{folder}/above"), "tree")
    parts = parts.select("tree", "part", F.col("root").alias("subroot"), F.col("top").alias("root"), F.concat("steps", "above").alias("steps"))
    return _proved(placed, parts, part_size, columns, ["subroot", "root"])
