"""A manifest of digests that proves single rows of a dataset, without the rest of it.

Each row has a digest.  The rows of a group are put in order, and every eight
neighbouring digests are hashed into one, again and again until one is left,
the group's subroot.  The subroots are rolled up to the root in the same way.
Who holds the root can check a row from its digest and the digests beside its
path, which are its proof.

A row's place gives its digits to base eight, one for each level.  Within blocks
of neighbouring rows the digits are grouped away from the last to the first, so
a block ends as one nested struct.  The tops of the blocks, far fewer, are
rolled up likewise, and hand the path above them to their block.  The nested
structs are then opened level by level, and each child takes the digests of its
siblings with it, so rows are never joined with their siblings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Digests hashed into one, and levels within a block, which holds up to ``FAN_OUT ** LEVELS`` rows.
FAN_OUT, LEVELS = 8, 3

_PATH = "array<struct<before:string,after:string>>"


def row_digest(*columns: str) -> Column:
    """SHA-256, in lower-case hex, of the values: ``-`` for null, else their length in bytes, a colon and the text."""
    texts = (F.col(c).cast("string") for c in columns)
    parts = (F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)
    return F.sha2(F.concat(*parts), 256)


def fold(digest: Column, path: Column) -> Column:
    """The root that a row's digest and path lead to; null for a null digest."""
    return F.aggregate(path, digest, lambda found, step: F.sha2(F.concat(step["before"], found, step["after"]), 256))


def siblings(path: Column) -> Column:
    """All digests beside a path in one text, from the row's level up and from left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")


def _in_order(rows: DataFrame, order: str) -> DataFrame:
    """``rows`` (tree, ``order``, digest, row) with their place in the tree and its size.

    Rows are sorted over all tasks, and each task's rows of a tree are counted,
    so no tree has to fit a task.  Rows alike in ``order`` go by digest.
    """
    dealt = rows.repartitionByRange("tree", order).sortWithinPartitions("tree", order, "digest")
    dealt = dealt.withColumn("at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("at", 33)
    counts = dealt.groupBy("tree", part.alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("part")) - F.col("rows")
    counts = counts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("size"))
    placed = dealt.withColumn("part", part).join(counts, ["tree", "part"])
    return placed.select("tree", (F.col("at") + F.col("shift")).alias("place"), "size", "digest", "row")


def _several(level: int) -> Column:
    """Whether the tree has more than one node left at the level, so that they are hashed."""
    return F.col("size") > FAN_OUT**level


def _roll_up(nodes: DataFrame) -> DataFrame:
    """One row for each block of ``nodes`` (tree, place, size, digest, row), with its digest and nested children."""
    block = F.floor(F.col("place") / FAN_OUT**LEVELS)
    digits = [f"digit{level}" for level in range(LEVELS)]
    places = [F.shiftright("place", 3 * level).bitwiseAND(F.lit(FAN_OUT - 1)).alias(d) for level, d in enumerate(digits)]
    nodes = nodes.select("tree", "size", block.alias("block"), *places, "digest", F.col("row").alias("inner"))
    nodes = nodes.repartition("tree", "block")
    for level, digit in enumerate(digits):
        child = F.struct(F.col(digit).alias("digit"), "digest", "inner")
        inner = F.array_sort(F.collect_list(child), lambda a, b: (a["digit"] - b["digit"]).cast("int"))
        nodes = nodes.groupBy("tree", "size", "block", *digits[level + 1 :]).agg(inner.alias("inner"))
        hashed = F.sha2(F.array_join("inner.digest", ""), 256)
        nodes = nodes.withColumn("digest", F.when(_several(level), hashed).otherwise(F.col("inner")[0]["digest"]))
    return nodes


def _open(blocks: DataFrame) -> DataFrame:
    """The nodes of blocks that know their ``path``, each with its own path."""
    others = [c for c in blocks.columns if c not in ("inner", "digest", "path")]
    for level in reversed(range(LEVELS)):
        digests = F.col("inner.digest")
        child = lambda node, i: F.struct(
            node["inner"].alias("inner"),
            node["digest"].alias("digest"),
            F.array_join(F.slice(digests, F.lit(1), i), "").alias("before"),
            F.array_join(F.slice(digests, i + 2, F.lit(FAN_OUT)), "").alias("after"),
        )
        blocks = blocks.select(*others, "path", F.explode(F.transform("inner", child)).alias("child"))
        longer = F.concat(F.array(F.struct("child.before", "child.after")), "path")
        path = F.when(_several(level), longer).otherwise(F.col("path"))
        blocks = blocks.select(*others, "child.inner", "child.digest", path.alias("path"))
    return blocks


def _blocks_and_paths(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The blocks of the nodes, and for each block the top of its tree and the path to it."""
    blocks = _roll_up(nodes).checkpoint()
    left = F.ceil(F.col("size") / FAN_OUT**LEVELS)
    tops = blocks.select("tree", F.col("block").alias("place"), left.alias("size"), "digest")
    if (tops.agg(F.max("size")).first()[0] or 1) == 1:
        paths = tops.select("tree", F.col("place").alias("block"), F.col("digest").alias("top"), F.array().cast(_PATH).alias("path"))
    else:
        above, paths = _blocks_and_paths(tops.withColumn("row", F.col("place")))
        paths = _open(above.join(paths, ["tree", "block"])).select("tree", F.col("inner").alias("block"), "top", "path").checkpoint()
    return blocks, paths


def with_proofs(
    rows: DataFrame, *, digest: str = "digest", group: str = "lang", order: str = "doc_id", output: str = "proof"
) -> DataFrame:
    """Add the struct ``output``: ``subroot`` of the row's group, ``root``, and the ``path`` from the row to the root.

    Each step of a path has the digests ``before`` and ``after`` it; see
    ``fold``.  Groups come in the order of their names' bytes, null first, and
    rows of a group by ``order``, null first, then by digest.  Only the columns
    given are moved, so give no long texts.  Repeated rows are rows of their
    own.  An empty table has no root and gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    kept = F.struct(*(c for c in rows.columns if c != output)).alias("row")
    leaves = _in_order(rows.select(tree.alias("tree"), F.col(order).alias("order"), F.col(digest).alias("digest"), kept), "order")
    blocks, paths = _blocks_and_paths(leaves)
    subroots = paths.where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("row"), F.col("top").alias("digest"))
    groups, above = _blocks_and_paths(_in_order(subroots.withColumn("order", F.col("row")), "order"))
    roots = _open(groups.join(above, ["tree", "block"]))
    roots = roots.select(F.col("inner").alias("tree"), F.col("top").alias("root"), F.col("path").alias("above")).checkpoint()
    # the paths of whole blocks are few, so they meet the roots before they meet the rows
    paths = paths.join(roots, "tree").withColumn("path", F.concat("path", "above")).drop("above")
    joined = blocks.join(paths, ["tree", "block"])
    proof = F.struct(F.col("top").alias("subroot"), "root", "path").alias(output)
    return _open(joined).select("inner.*", proof)


def checked_copies(docs: DataFrame, received: str = "received_text") -> DataFrame:
    """Prove for each document whether the text received for it is the one in the manifest.

    The manifest covers id, source, language, length and text of ``docs``;
    ``received`` is the column with the text to be checked.
    """
    fields = ["doc_id", "source", "lang", "n_chars"]
    rows = docs.select("doc_id", "lang", row_digest(*fields, "text").alias("leaf"), row_digest(*fields, received).alias("found"))
    proved = with_proofs(rows, digest="leaf")
    proved = proved.withColumn("folded_root", fold(F.col("found"), F.col("proof.path")))
    return proved.select(
        "doc_id",
        "leaf",
        "proof.subroot",
        "proof.root",
        F.sha2(siblings(F.col("proof.path")), 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("proof.root")).alias("verified"),
    )
