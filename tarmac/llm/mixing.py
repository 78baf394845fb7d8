"""Mix documents so that domains get target shares of the tokens, with soft membership.

A naive Bayes classifier, learned from a table of labelled documents, gives each
document a probability for every domain. The rates at which documents are taken
then solve a least-squares problem: expected tokens per domain should meet the
targets, with rates at or above zero and near one where the targets leave a
choice. Projected gradient steps solve it; each step is one aggregate over the
documents, and only one number per domain reaches the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.storage import documents, new_folder, stored

#: Strings whose frequency in a text, per character, the classifier looks at.
MARKS = ["!", "|", ".", ",", "$", "%", "=", "\n", "A", "E", "T", "e", "t", "0", "5"]
_BINS = 12
#: Token shares of good and poor documents after mixing.
QUALITY_TARGETS = {"good": 0.95, "poor": 0.05}


def _bin(share: Column) -> Column:
    """A share from 0 to 1 on a scale of powers of two."""
    return F.least(F.floor(F.log2(1 + share * 2000)), F.lit(_BINS - 1)).cast("int")


def describe(df: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``tokens`` (words between spaces) and the ``features`` of every whole text."""
    body = F.coalesce(F.col(text), F.lit(""))
    size = F.greatest(F.length("body"), F.lit(1))
    rates = [_bin((F.length("body") - F.length(F.replace("body", F.lit(m), F.lit("")))) / size) for m in MARKS]
    words = F.size("words")
    return (df.select(F.col(key), body.alias("body")).withColumn("words", F.split("body", " "))
            .select(key, words.cast("long").alias("tokens"),
                    F.array(*rates, _bin(F.size(F.array_distinct("words")) / words)).alias("features")))


def posteriors(described: DataFrame, labels: DataFrame, *, key: str = "doc_id",
               domain: str = "domain") -> tuple[DataFrame, list[str]]:
    """Add ``p``, an array of domain probabilities, and return the domains in its order.

    ``labels`` holds ``key`` and ``domain``; rows with a null in either are ignored. Without
    any label there is one domain, ``unknown``.
    """
    known = described.join(labels.where(F.col(domain).isNotNull()).select(key, F.col(domain).alias("domain")), key)
    rows = (known.select("domain", F.posexplode("features").alias("feature", "bin"))
            .groupBy("domain", "feature", "bin").count().collect())  # features x bins x domains numbers
    count = {(r["domain"], r["feature"], r["bin"]): r["count"] for r in rows}
    names = sorted({r["domain"] for r in rows}) or ["unknown"]
    features = len(MARKS) + 1
    total = {d: sum(count.get((d, 0, b), 0) for b in range(_BINS)) for d in names}
    logs = []
    for d in names:
        score = F.lit(math.log(total[d] + 1))
        for f in range(features):
            table = [math.log((count.get((d, f, b), 0) + 0.5) / (total[d] + 0.5 * _BINS)) for b in range(_BINS)]
            score = score + F.element_at(F.array(*map(F.lit, table)), F.get("features", F.lit(f)) + 1)
        logs.append(score)
    out = described.withColumn("logs", F.array(*logs)).withColumn("top", F.array_max("logs"))
    parts = [F.exp(F.get("logs", F.lit(k)) - F.col("top")) for k in range(len(names))]
    p = F.array(*[x / sum(parts[1:], parts[0]) for x in parts])
    return out.withColumn("p", p).drop("logs", "top"), names


def fit_rates(members: DataFrame, targets: list[float], *, ridge: float = 1e-3, step: float = 1.0,
              tolerance: float = 1e-3, max_steps: int = 40) -> Column:
    """The rate of each document as an expression over its probabilities ``p``.

    ``members`` holds ``tokens`` and ``p``; ``targets`` are the domains' shares, scaled to
    sum to one. Squared errors are taken relative to the shares before mixing, and gradients
    relative to a document's tokens, so small domains and short documents move as fast as
    others and a step of one is always stable. Steps end when every domain is within ``tolerance`` of its target
    or the shares stop moving, as they do when the targets can't be reached.
    """
    goal = [t / sum(targets) for t in targets]
    parts = [F.get("p", F.lit(k)) for k in range(len(goal))]
    weight = F.col("tokens").cast("double")
    rate, before, scale = F.lit(1.0), None, None
    for _ in range(max_steps):
        row = members.agg(F.sum(weight), *[F.sum(weight * rate * p) for p in parts]).first()
        if not row[0]:
            return F.lit(1.0)
        shares = [x / row[0] for x in row[1:]]
        gap = [s - g for s, g in zip(shares, goal)]
        if max(map(abs, gap)) < tolerance or before and max(abs(a - b) for a, b in zip(shares, before)) < tolerance / 50:
            break
        before, scale = shares, scale or [max(s, 1e-6) for s in shares]
        first, *others = [p * (step * e / s) for p, e, s in zip(parts, gap, scale)]
        rate = F.greatest(F.lit(0.0), rate * (1 - step * ridge) + step * ridge - sum(others, first))
    return rate


def mix(df: DataFrame, labels: DataFrame, targets: dict[str, float], folder: str, *, key: str = "doc_id",
        text: str = "text", domain: str = "domain") -> DataFrame:
    """Decide for every document whether it is taken: ``key, tokens, domains, p, rate, taken``.

    A document is taken with probability ``rate / highest rate``, drawn from a hash of its
    key, so the taken tokens keep the target proportions and none is taken twice. Domains
    without a target get none of the tokens; targets of unknown domains are left out. A null
    text has one empty word.
    """
    described = stored(describe(df, key=key, text=text), folder, "described")
    members, names = posteriors(described, labels, key=key, domain=domain)
    members = stored(members.drop("features"), folder, "members")
    goal = [targets.get(n, 0.0) for n in names]
    rate = fit_rates(members, goal) if sum(goal) > 0 else F.lit(1.0)
    rated = members.withColumn("rate", rate)
    highest = rated.agg(F.max("rate")).first()[0] or 1.0
    draw = F.pmod(F.xxhash64(F.lit("mix"), key), F.lit(1 << 30)) / (1 << 30)
    return rated.select(key, "tokens", F.array(*map(F.lit, names)).alias("domains"), "p", "rate",
                        (draw < F.col("rate") / highest).alias("taken"))


def quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled documents as domains: ``good`` (quality 1) and ``poor`` (quality 0)."""
    return (spark.read.parquet(f"{data_dir}/labels.parquet").groupBy("doc_id").agg(F.max("quality").alias("quality"))
            .select("doc_id", F.when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor").alias("domain")))


def quality_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents to 95 % of the tokens from good texts and 5 % from poor ones.

    Returns ``doc_id, tokens, domains, p, rate, taken``.
    """
    return mix(documents(spark, data_dir), quality_labels(spark, data_dir), QUALITY_TARGETS,
               new_folder(spark, "quality_mix"))
