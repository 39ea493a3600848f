"""Merkle trees over the rows of a table, and the proof of every row.

Each tree's rows are ranked by a distributed sort.  The binary digits of a
rank, taken as columns, say where a row stands: grouping away the last digit
joins pairs of nodes, with both kept inside the new node as nested structs.
That runs within blocks of 2**DIGITS rows, so no row of the result outgrows a
block; a nested transform then hands every leaf its siblings, without a join.
The roots of the blocks are the rows of the next tier, a thousandth as many.

An odd node out is hashed alone, as long as its tree has other nodes at that
level.  Rows that are equal in tree, order and leaf may change places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.tables import corpus_table
from quarry.session import materialize

DIGITS = 10
"""A block holds up to 2**DIGITS rows."""
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
_STEP = "array<struct<before: string, after: string>>"


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts put together, as lowercase hex."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf_digest(*values: Column | str) -> Column:
    """Digest of a row's values, each as its UTF-8 length, a colon and itself, or ``-`` for null."""
    texts = [F.col(v).cast("string") if isinstance(v, str) else v.cast("string") for v in values]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def siblings_digest(proof: Column) -> Column:
    """Digest of all siblings in a proof, from the leaf up and left to right."""
    return digest(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""))


def _ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``rank``, from 0 within each ``tree`` by ``order``, and ``total``, the tree's rows.

    The sort deals rows out by tree and order, so a tree with most of the rows
    is spread over many tasks.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ["tree", *order]
    # Written, as a second sort might draw other borders between the parts.
    placed = materialize(rows.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
                         .withColumn("place", F.monotonically_increasing_id()).withColumn("part", F.shiftright("place", 33)))
    # At most one row per tree and part.
    runs = placed.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("place").alias("first"))
    tree = Window.partitionBy("tree")
    so_far = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = runs.select("tree", "part", F.sum("n").over(tree).alias("total"), (F.sum("n").over(so_far) - F.col("n") - F.col("first")).alias("shift"))
    return placed.join(starts, ["tree", "part"]).select("tree", "total", (F.col("place") + F.col("shift")).alias("rank"), "node", "item")


def _rolled(ranked: DataFrame) -> DataFrame:
    """One row per block of (tree, total, rank, node, item): its root with all nodes below nested inside."""
    digits = [f"digit{i}" for i in reversed(range(DIGITS))]
    level = ranked.select("tree", "total", F.shiftright("rank", DIGITS).alias("block"),
                          *(F.shiftright("rank", i).bitwiseAND(1).alias(f"digit{i}") for i in reversed(range(DIGITS))),
                          F.struct("node", "item").alias("inner"))
    # All groupings below keep to this partitioning and this order.
    level = level.repartition("tree", "block").sortWithinPartitions("tree", "total", "block", *digits)
    for i in range(DIGITS):
        digits.pop()
        pair = level.groupBy("tree", "total", "block", *digits).agg(
            F.first(F.when(F.col(f"digit{i}") == 0, F.col("inner")), ignorenulls=True).alias("left"),
            F.first(F.when(F.col(f"digit{i}") == 1, F.col("inner")), ignorenulls=True).alias("right"))
        node = F.when(F.col("right").isNotNull(), digest(F.col("left.node"), F.col("right.node"))).when(
            F.col("total") > 1 << i, digest(F.col("left.node"))).otherwise(F.col("left.node"))
        below = F.when(F.col("right").isNull(), F.array("left")).otherwise(F.array("left", "right"))
        level = pair.select("tree", "total", "block", *digits, F.struct(node.alias("node"), below.alias("below")).alias("inner"))
    return level


def _leaves(inner: Column, total: Column, level: int, above: Column) -> Column:
    """Array of (item, proof) of all leaves in a nested node; ``above`` is the proof of the node itself."""
    if level == 0:
        return F.array(F.struct(inner["item"].alias("item"), above.alias("proof")))
    below = inner["below"]

    def child(node: Column, side: Column) -> Column:
        sibling = F.when(F.size(below) == 2, F.element_at(below, F.when(side == 0, 2).otherwise(1))["node"]).otherwise("")
        step = F.struct(F.when(side == 1, sibling).otherwise("").alias("before"), F.when(side == 0, sibling).otherwise("").alias("after"))
        # Where a tree has come down to one node, nothing is hashed.
        steps = F.when(total > 1 << (level - 1), F.array(step)).otherwise(F.array()).cast(_STEP)
        return _leaves(node, total, level - 1, F.concat(steps, above))

    return F.flatten(F.transform(below, child))


def forest(rows: DataFrame, order: list[str]) -> DataFrame:
    """(tree, item, subroot, root, proof) for every row of (tree, node, item) and the columns in ``order``.

    ``tree`` is a string without nulls, ``node`` a row's digest, and ``item``
    anything to carry along.  ``subroot`` is the root of the row's tree.  The
    trees' roots, ordered by ``tree``, are the leaves of one more tree, whose
    root is ``root``.
    """
    return _proofs(_ranked(rows, order), joined=False)


def _proofs(ranked: DataFrame, joined: bool) -> DataFrame:
    """Proofs up to the root of each tree, or, unless the trees are ``joined`` already, of the tree that joins them."""
    blocks = materialize(_rolled(ranked))
    if (blocks.agg(F.max("block")).first()[0] or 0) > 0:
        total = F.shiftright(F.col("total") + ((1 << DIGITS) - 1), DIGITS)
        above = _proofs(blocks.select("tree", total.alias("total"), F.col("block").alias("rank"), "inner.node", F.col("block").alias("item")), joined)
        blocks = blocks.join(above.withColumnRenamed("item", "block"), ["tree", "block"])
    elif joined:
        blocks = blocks.select("*", F.col("inner.node").alias("subroot"), F.col("inner.node").alias("root"), F.array().cast(_STEP).alias("proof"))
    else:
        roots = blocks.select(F.lit("").alias("tree"), "inner.node", F.col("tree").alias("item"))
        above = _proofs(_ranked(roots, ["item"]), joined=True).select(F.col("item").alias("tree"), "root", "proof")
        blocks = blocks.withColumn("subroot", F.col("inner.node")).join(above, "tree")
    leaves = _leaves(F.col("inner"), F.col("total"), DIGITS, F.col("proof"))
    return blocks.select("tree", "subroot", "root", F.explode(leaves).alias("leaf")).select("tree", "leaf.item", "subroot", "root", "leaf.proof")


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf, roots and proof of every document, one tree per language, and whether a tampered copy is found out.

    The copy has 1 added to ``n_chars`` in documents whose id has a CRC-32 that 7 divides.
    """
    docs = corpus_table(spark, data_dir, "documents").select(*FIELDS)
    tampered = [F.col("n_chars") + 1 if f == "n_chars" else F.col(f) for f in FIELDS]
    touched = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0) & F.col("n_chars").isNotNull()
    rows = docs.select("doc_id", F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"), leaf_digest(*FIELDS).alias("node"),
                       F.when(touched, leaf_digest(*tampered)).alias("tampered"))
    rows = rows.withColumn("item", F.struct("doc_id", F.col("node").alias("leaf"), "tampered"))
    found = forest(rows, ["doc_id", "node"]).select("item.*", "subroot", "root", "proof")
    found = found.withColumn("folded_root", fold(F.coalesce("tampered", "leaf"), F.col("proof")))
    return found.select("doc_id", "leaf", "subroot", "root", siblings_digest(F.col("proof")).alias("proof_sha256"), "folded_root",
                        (F.col("folded_root") == F.col("root")).alias("verified"))
