"""Merkle manifests against a plain recursive version."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tarmac.llm.manifest import document_manifest, folded_root, merkle_manifest, record_digest


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def record(*values) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_root(nodes: list[str], fanout: int) -> str:
    while len(nodes) > 1:
        nodes = [digest(*nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0]


@pytest.mark.parametrize("fanout", [2, 3])
def test_roots_and_proofs(spark, scratch_dir, fanout):
    groups = {None: 1, "": 2, "b": 17, "ä": 8, "a": 4}
    rows = [(i // 2 if i % 7 else None, group, f"{group}{i}") for group, n in groups.items() for i in range(n)]
    records = spark.createDataFrame(rows, "id int, root string, text string").withColumn(
        "leaf", record_digest(F.col("id"), F.col("text")))
    got = merkle_manifest(records.withColumnRenamed("root", "place"), scratch_dir, leaf="leaf", group="place",
                          order="id", fanout=fanout).withColumn("folded", folded_root(F.col("leaf"), F.col("steps")))
    found = got.withColumn("wrong", folded_root(F.lit(digest("other")), F.col("steps"))).collect()
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    leaves = {g: [record(i, t) for i, place, t in ordered if place == g] for g in groups}
    assert len(found) == len(rows) and {r.folded for r in found} == {r.root for r in found} and len({r.root for r in found}) == 1
    assert all(r.wrong != r.root for r in found)
    for g in (None, "a"):  # without rows alike in group and order the order of leaves is plain
        if len({r.id for r in found if r.place == g}) == len(leaves[g]):
            assert {r.subroot for r in found if r.place == g} == {plain_root(leaves[g], fanout)}
    subroots = {r.place: r.subroot for r in found}
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    assert found[0].root == plain_root([subroots[g] for g in names], fanout)


def test_the_order_of_rows_and_partitions_changes_nothing(spark, scratch_dir):
    records = spark.range(60).select("id", (F.col("id") % 3).alias("g"), record_digest(F.col("id")).alias("leaf"))
    got = [{(r.id, r.subroot, r.root) for r in merkle_manifest(
        records.repartition(n, "leaf"), f"{scratch_dir}/{n}", leaf="leaf", group="g", order="id").collect()} for n in (1, 7)]
    assert got[0] == got[1]
    leaves = [record(i) for i in range(60)]
    assert {s for _, s, _ in got[0]} == {plain_root(leaves[g::3], 2) for g in range(3)}


def test_every_document_leads_to_the_root(spark, odd_dir):
    got = document_manifest(spark, odd_dir)
    assert got.count() == spark.read.parquet(f"{odd_dir}/documents.parquet").count()
    assert got.where(folded_root(F.col("leaf"), F.col("steps")) != F.col("root")).count() == 0


def test_no_records(spark, scratch_dir):
    records = spark.createDataFrame([], "id int, g string, leaf string")
    assert merkle_manifest(records, scratch_dir, leaf="leaf", group="g", order="id").count() == 0
