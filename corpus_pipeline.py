"""Prepare a text corpus for training, stage by stage.

Every stage takes the documents that the one before it kept, as stored Parquet,
and returns documents; the last also says which shard each belongs to:

1. ``languages``: documents in no known language go.
2. ``near_duplicates``: one document of each group of similar texts stays.
3. ``benchmark_leaks``: documents that hold a benchmark passage go.
4. ``mixing``: poor texts are thinned out until good ones have their share of the tokens.
5. ``shards``: documents are spread over shards by their id.

Rows are told apart by a hash of all their columns, since ids may be missing or repeat: dropping one row
never drops another that shares its id. Columns besides those of documents stay, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import decontamination, jaccard_join, language_id, mixing, sharding
from tarmac.llm.storage import documents, new_folder, stored

#: A text this far from every language profile isn't in any of them.
MIN_LANGUAGE_SCORE = 0.15
SHARDS = 40


def with_row_hash(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a hash of each whole row, and the name of that column, which no other has."""
    name = "row_hash"
    while name in map(str.lower, docs.columns):
        name += "_"
    return docs.withColumn(name, F.xxhash64(*[F.col(f"`{c}`").cast("string") for c in docs.columns], F.concat(
        *[F.when(F.col(f"`{c}`").isNull(), "0").otherwise("1") for c in docs.columns]))), name


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a known language and set ``lang`` to it.

    A text without letters, a null or empty one included, is in none. If no document
    names its language, nothing can be learned and all documents stay as they are.
    """
    learned = language_id.profiles(docs)
    if not learned:
        return docs
    found = language_id.identify(docs.select("text", F.struct("*").alias("document")), learned)
    known = found.where((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("lang_score") >= MIN_LANGUAGE_SCORE))
    return known.select(*[F.col("lang_pred" if c == "lang" else f"document.`{c}`").alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of similar texts: the one with the smallest ``doc_id``, null last.

    Of fully equal rows one stays. Texts without words are similar to nothing but equal rows.
    """
    keyed, row = with_row_hash(docs)
    folder = new_folder(spark, "near_duplicates")
    groups = jaccard_join.near_duplicates(keyed, folder, key=row).select(row, "component_id").distinct()
    members = stored(keyed.groupBy(row).agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"))
                     .join(groups, row), folder, "members")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row))[row].alias("first"))
    dropped = members.join(first, "component_id").where(F.col(row) != F.col("first")).select(row)
    repeated = members.where("copies > 1").select(row)
    kept = keyed.join(stored(dropped, folder, "dropped"), row, "left_anti")
    once = kept.join(repeated, row, "left_anti")
    return once.unionByName(kept.join(repeated, row, "left_semi").dropDuplicates([row])).select(
        [F.col(f"`{c}`") for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row whose text holds a passage of the ``benchmark`` table."""
    keyed, row = with_row_hash(docs)
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    leaks = stored(decontamination.benchmark_leaks(keyed, benchmark, key=row).select(row).distinct(),
                   new_folder(spark, "benchmark_leaks"), "leaks")
    return keyed.join(leaks, row, "left_anti").select([F.col(f"`{c}`") for c in docs.columns])


def mix_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Thin out texts that look poor until good ones make up their target share of the tokens."""
    keyed, row = with_row_hash(docs)
    labels = keyed.select(row, "doc_id").distinct().join(mixing.quality_labels(spark, sf_dir), "doc_id").select(row, "domain")
    mixed = mixing.mix(keyed.select(row, "text"), labels, mixing.QUALITY_TARGETS, new_folder(spark, "mixing"), key=row)
    left_out = mixed.where(~F.col("taken")).select(row).distinct()
    return keyed.join(left_out, row, "left_anti").select([F.col(f"`{c}`") for c in docs.columns])


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the ``shard`` of each document."""
    return sharding.assign_shards(docs, "doc_id", [1.0] * SHARDS)


STAGES = [
    ("languages", identify_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("mixing", mix_quality),
    ("shards", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``, each stored before the next."""
    folder, docs = new_folder(spark, "corpus_pipeline"), documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), folder, name)
    return docs
