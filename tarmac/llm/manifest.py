"""Merkle manifests: one digest for a whole dataset, and for each record a short proof that it belongs.

Records are the leaves of one hash tree for each group; the groups' roots, in
turn, are the leaves of a last tree, whose root stands for the dataset. Who
holds that root can check any record with the record's proof alone, and a
changed record no longer leads to the root.

Each level is built by joining its nodes with themselves: every node asks for
the nodes in the other slots of its run by their computed places, and the node
in slot 0 then emits the parent. Proofs are handed down the tree again, level by
level, so the long ones exist only once, at the leaves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.storage import documents, new_folder, stored

#: Nodes that share a parent.
FANOUT = 2
NO_STEPS = "CAST(array() AS array<struct<before: string, after: string>>)"


def digest(*parts: Column) -> Column:
    """The SHA-256 digest of the parts put together, in lowercase hex."""
    return F.sha2(F.concat(*parts), 256)


def record_digest(*columns: Column) -> Column:
    """The digest of a record: each value as text after its length in bytes, or ``-`` for null.

    The lengths keep values apart, so no two different records are hashed from the same text.
    """
    texts = [c.cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def folded_root(leaf: Column, steps: Column) -> Column:
    """The root that a leaf leads to with the ``steps`` of its proof."""
    return F.aggregate(steps, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def proof_digest(steps: Column) -> Column:
    """One digest of all siblings that a proof names, from the leaf up to the root, each run left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _numbered(leaves: DataFrame, folder: str) -> DataFrame:
    """Leaves (``tree, place, leaf, record``) with ``at``, their number in the tree by ``place``, from 0.

    Sorted ranges are numbered on their own and shifted by the leaves before them, so a tree may
    hold any share of the rows. Rows with the same place are ordered by digest.
    """
    rows = stored(leaves.withColumn("row", F.monotonically_increasing_id()), folder, "leaves")
    placed = stored(rows.repartitionByRange("tree", "place", "leaf", "row").withColumn("range", F.spark_partition_id()),
                    folder, "ranges")
    earlier = Window.partitionBy("tree").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    base = (placed.groupBy("tree", "range").count()
            .select(F.col("tree").alias("t"), F.col("range").alias("r"),
                    F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("base")))
    within = F.row_number().over(Window.partitionBy("tree", "range").orderBy("place", "leaf", "row"))
    return (placed.withColumn("within", within)
            .join(base, F.col("tree").eqNullSafe(F.col("t")) & (F.col("range") == F.col("r")))
            .select("tree", (F.col("base") + F.col("within") - 1).alias("at"), "leaf", "record"))


def _with_siblings(nodes: DataFrame, fanout: int) -> DataFrame:
    """Add the digests ``before`` and ``after`` each node in its run; both are empty without siblings."""
    slot = F.col("at") % fanout
    others = nodes.select(F.col("tree").alias("t"), F.col("at").alias("a"), F.col("leaf").alias("other"))
    found = nodes
    for shift in range(1, fanout):
        # With two slots this is the place with its last bit flipped.
        sibling = F.col("at") - slot + (slot + shift) % fanout
        found = (found.join(others, F.col("tree").eqNullSafe(F.col("t")) & (F.col("a") == sibling), "left")
                 .withColumnRenamed("other", f"other{shift}").drop("t", "a"))
    parts = {shift: F.coalesce(f"other{shift}", F.lit("")) for shift in range(1, fanout)}
    # The node `shift` slots on stands behind this one until the run's end is passed.
    after = [F.when(slot + shift < fanout, part).otherwise("") for shift, part in parts.items()]
    before = [F.when(slot + shift >= fanout, part).otherwise("") for shift, part in parts.items()]
    return (found.withColumns({"before": F.concat(*before), "after": F.concat(*after)})
            .drop(*[f"other{shift}" for shift in parts]))


def _trees(leaves: DataFrame, folder: str, fanout: int) -> tuple[DataFrame, DataFrame]:
    """Every leaf with its proof (``tree, leaf, record, top, steps``), and every tree's root (``tree, leaf``)."""
    nodes = stored(_with_siblings(_numbered(leaves, folder), fanout), folder, "level-0")
    levels, most = [nodes], (nodes.agg(F.max("at")).first()[0] or 0) + 1
    while most > 1:
        most = -(-most // fanout)
        # A tree that is down to one node keeps it as it is.
        complete = (F.col("at") == 0) & (F.col("after") == "")
        parents = nodes.where(F.col("at") % fanout == 0).select(
            "tree", F.floor(F.col("at") / fanout).alias("at"),
            F.when(complete, F.col("leaf")).otherwise(digest(F.col("leaf"), F.col("after"))).alias("leaf"))
        nodes = stored(_with_siblings(parents, fanout), folder, f"level-{len(levels)}")
        levels.append(nodes)

    def hand_down(above: DataFrame, level: DataFrame) -> DataFrame:
        parent = above.select(F.col("tree").alias("t"), F.col("at").alias("a"), "top", F.col("steps").alias("rest"))
        alone = (F.col("at") == 0) & (F.col("after") == "")
        step = F.when(alone, F.expr(NO_STEPS)).otherwise(F.array(F.struct("before", "after")))
        return (level.join(parent, F.col("tree").eqNullSafe(F.col("t")) & (F.floor(F.col("at") / fanout) == F.col("a")))
                .withColumn("steps", F.concat(step, "rest")).drop("t", "a", "rest", "before", "after"))

    top = levels[-1].withColumns({"top": F.col("leaf"), "steps": F.expr(NO_STEPS)})
    return reduce(hand_down, reversed(levels[:-1]), top), levels[-1].select("tree", "leaf")


def merkle_manifest(records: DataFrame, folder: str, *, leaf: str, group: str, order: str,
                    fanout: int = FANOUT) -> DataFrame:
    """Add ``subroot``, ``root`` and ``steps`` to records that hold their digest in the column ``leaf``.

    Each value of ``group``, null included, has a tree whose leaves ascend by ``order``; the trees'
    roots ascend by group, null first, texts byte by byte. In a tree, every ``fanout`` consecutive
    nodes, or fewer at the end, make a parent, until one node is left. ``steps`` proves a record: see
    ``folded_root``. Rows alike in group and order are ordered by digest; equal rows are leaves of
    their own. No records make no rows. Pass narrow records; existing columns of the new names are
    replaced. ``folder`` takes the intermediate tables.
    """
    records = records.drop("subroot", "root", "steps")
    leaves = records.select(F.col(group).alias("tree"), F.col(order).alias("place"), F.col(leaf).alias("leaf"),
                            F.struct("*").alias("record"))
    proofs, subroots = _trees(leaves, f"{folder}/records", fanout)
    roots, _ = _trees(subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("place"), "leaf",
                                      F.struct(F.col("tree").alias("group")).alias("record")), f"{folder}/groups", fanout)
    roots = stored(roots.select("record.group", F.col("leaf").alias("subroot"), F.col("steps").alias("last_steps"),
                                F.col("top").alias("root")), folder, "roots")
    return (proofs.join(roots, F.col("tree").eqNullSafe(F.col("group")))
            .select("record.*", "subroot", "root", F.concat("steps", "last_steps").alias("steps")))


def document_manifest(spark: SparkSession, data_dir: str, **extra: Column) -> DataFrame:
    """The manifest of the ``documents`` table, a tree for each language: ``doc_id, leaf, subroot, root, steps``.

    A leaf is the digest of ``doc_id, source, lang, n_chars, text``. ``extra`` columns of the documents
    are computed in the same pass and returned too.
    """
    rows = documents(spark, data_dir).select(
        "doc_id", "lang", document_digest().alias("leaf"), *[c.alias(name) for name, c in extra.items()])
    return merkle_manifest(rows, new_folder(spark, "document_manifest"), leaf="leaf", group="lang",
                           order="doc_id").drop("lang")


def document_digest(**changed: Column) -> Column:
    """The digest of a document, with ``changed`` columns in place of its own."""
    return record_digest(*[changed.get(c, F.col(c)) for c in ("doc_id", "source", "lang", "n_chars", "text")])
