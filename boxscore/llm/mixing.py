"""Mix documents so that each domain gets its share of the tokens.

A classifier trained on the labelled documents gives every document a
probability for each domain, so a document belongs to several domains in
part.  Then each document gets a rate, the number of times it should be used.
Projected gradients fit nonnegative rates by least squares, so that the expected
tokens of each domain meet its target.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxscore.llm.common import read_table, saved

DOMAINS = ("clean", "low_quality", "toxic")
WEIGHTS = {"clean": 0.98, "low_quality": 0.02, "toxic": 0.0}
MAX_LABELLED = 20_000     # labelled documents that the classifier is trained on, by hash order
VOCABULARY = 4_096        # words that the classifier counts
MAX_STEPS = 40
PRECISION = 1e-2          # of its own target tokens, that a domain may miss
UNWANTED = 1e-3           # of its tokens, that a domain of target 0 may keep
DOUBT = 0.05              # a lower probability is the classifier's doubt, no part of the document
REGULARISATION = 1e-2     # keeps the classifier from learning its sample by heart
# Kinds of characters whose share of the text the classifier sees.
KINDS = {"marks": r"[#*$%&!|]", "capitals": r"\p{Lu}", "digits": r"\d"}


def domain_of(quality: Column, toxic: Column) -> Column:
    """Index in DOMAINS of a labelled document; null without a label."""
    return (F.when(toxic == 1, 2.0).when(quality == 0, 1.0)
            .when((quality == 1) & (F.coalesce(toxic, F.lit(0)) == 0), 0.0))


def _with_features(docs: DataFrame) -> DataFrame:
    """``input``, a struct of the row's own columns, with its words and the share of each kind of characters.

    Own columns are packed, so that none of them can clash with the classifier's.
    """
    out = docs.select(F.struct("*").alias("input"), F.coalesce("text", F.lit("")).alias("text"))
    length = F.greatest(F.length("text"), F.lit(1))
    out = out.withColumns({kind: F.regexp_count("text", F.lit(pattern)) / length for kind, pattern in KINDS.items()})
    return RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[\s.,;:!?]+").transform(out)


def _without_doubt(domains: Column) -> list[Column]:
    """The probability of each domain, where those below DOUBT are left out."""
    seen = [F.when(domains[i] >= DOUBT, domains[i]).otherwise(0.0) for i in range(len(DOMAINS))]
    return [p / sum(seen) for p in seen]


def telling_words(sample: DataFrame, totals: dict[int, int]) -> list[str]:
    """The words of ``sample`` (words, domain) that tell the domains apart best, by their chi-squared value."""
    counts = sample.select("domain", F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(
        F.count("*").alias("n"), *[F.count_if(F.col("domain") == k).alias(f"n{k}") for k in totals])
    usual = {k: F.col("n") * (n / sum(totals.values())) for k, n in totals.items()}
    score = sum((F.col(f"n{k}") - usual[k]) * (F.col(f"n{k}") - usual[k]) / usual[k] for k in totals)
    return [r.word for r in counts.orderBy(score.desc(), "word").limit(VOCABULARY).select("word").collect()]


def train_domains(docs: DataFrame, labels: DataFrame) -> PipelineModel | int:
    """A classifier of DOMAINS from up to MAX_LABELLED labelled documents.

    If these have only one domain, that domain's index is returned, and
    without any labelled document that of the first domain.
    """
    chosen = (labels.select("doc_id", domain_of(F.col("quality"), F.col("toxic")).alias("domain"))
              .filter("doc_id is not null and domain is not null")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED))
    # The sample's size is bounded, so the documents need not be shuffled to find it.
    sample = saved(_with_features(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
                   .withColumn("domain", F.col("input.domain")).drop("input"), "labelled-sample").filter("size(words) > 0")
    found = {int(r.domain): r.n for r in sample.groupBy("domain").agg(F.count("*").alias("n")).collect()}
    if len(found) < 2:
        return min(found, default=0)
    return Pipeline(stages=[
        CountVectorizerModel.from_vocabulary(telling_words(sample, found), "words", "counts", binary=True),
        VectorAssembler(inputCols=["counts", *KINDS], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="domain", probabilityCol="posterior",
                           family="multinomial", regParam=REGULARISATION, maxIter=25),
    ]).fit(sample)


def with_domains(docs: DataFrame, model: PipelineModel | int) -> DataFrame:
    """``docs`` with n_tokens, its words, and domains, the probability of each of DOMAINS."""
    rows = _with_features(docs)
    if isinstance(model, int):
        domains = [F.lit(float(k == model)) for k in range(len(DOMAINS))]
    else:
        rows, posterior = model.transform(rows), vector_to_array("posterior")
        # A domain that has no labelled document has no place in the classifier's answer.
        rows = rows.withColumn("posterior", F.array(*[
            F.coalesce(F.get(posterior, F.lit(k)), F.lit(0.0)) for k in range(len(DOMAINS))]))
        domains = _without_doubt(F.col("posterior"))
    return rows.select(*[F.col("input")[c].alias(c) for c in docs.columns if c.lower() not in ("n_tokens", "domains")],
                       F.size("words").cast("long").alias("n_tokens"), F.array(*domains).alias("domains"))


def solve_rates(docs: DataFrame, weights: dict[str, float] = WEIGHTS) -> Column:
    """The rate of each row of ``docs`` (n_tokens, domains) as a column.

    Least squares between the expected tokens of each domain and its target,
    by projected gradients: all rates start at 1, and each step changes a
    document's rate by its domains' shares of the remaining error, but never
    below 0.  A step takes one sum over all documents.  The targets use the
    domain of the largest weight once.  A domain that is too small for its
    share is used more than once, and one without documents gets none.  The
    steps end when every domain is within PRECISION of its target, and one of
    target 0 keeps at most UNWANTED of its tokens.
    """
    k = len(DOMAINS)
    share = np.array([weights[d] for d in DOMAINS]) / sum(weights.values())
    parts = _without_doubt(F.col("domains"))
    rate = F.lit(1.0)
    target = allowed = None
    for _ in range(MAX_STEPS):
        rows = docs.select(*[p.alias(f"p{i}") for i, p in enumerate(parts)],
                           F.col("n_tokens").cast("double").alias("n"), rate.alias("r"))
        # A document at rate 0 can't give way any further.
        row = rows.agg(*[F.coalesce(F.sum(x), F.lit(0.0)) for i in range(k) for x in (
            F.col("r") * F.col("n") * F.col(f"p{i}"),
            F.when(F.col("r") > 0, F.col("n") * F.col(f"p{i}") * F.col(f"p{i}")))]).first()
        used, active = np.array(row[::2]), np.array(row[1::2])
        if target is None:
            largest = np.where(used > 0, share, 0).argmax()
            target = np.where(used > 0, share * used[largest] / share[largest] if share[largest] else used, 0)
            allowed = np.where(target > 0, PRECISION * target, UNWANTED * np.maximum(used, 1))
        error = used - target
        if (np.abs(error) <= allowed).all():
            break
        step = np.divide(error, active, out=np.zeros(k), where=active > 0)
        rate = F.greatest(F.lit(0.0), rate - sum(p * float(g) for p, g in zip(parts, step)))
    return rate


def mixing_rates(docs: DataFrame, labels: DataFrame, weights: dict[str, float] = WEIGHTS) -> DataFrame:
    """``docs`` with n_tokens, domains and rate; every row is kept.

    Null and empty texts have no tokens and don't change the totals.  The
    result is written to the shared folder once, so that the steps read
    numbers and not texts.
    """
    model = train_domains(docs, labels)
    placed = saved(with_domains(docs.drop("rate"), model), "domains")
    return placed.withColumn("rate", solve_rates(placed, weights))


def mixing_report(spark: SparkSession, root: str) -> DataFrame:
    """Domain probabilities and rate of every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    model = train_domains(docs, read_table(spark, root, "labels"))
    placed = saved(with_domains(docs, model).drop("text"), "domains")
    return placed.withColumn("rate", solve_rates(placed))


def mix(docs: DataFrame, labels: DataFrame, weights: dict[str, float] = WEIGHTS) -> DataFrame:
    """The documents as often as their rates say, with the columns of ``docs``.

    A rate of 2.3 gives two copies, and a third with probability 0.3 that
    follows from a hash of the doc_id.
    """
    chance = F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(1 << 30)) / float(1 << 30)
    rated = mixing_rates(docs, labels, weights)
    # Rounded, as a rate of 1 may come out a trace lower.
    copies = F.floor(F.round("rate", 9) + chance).cast("int")
    return (rated.filter(copies > 0).withColumn("_copy", F.explode(F.sequence(F.lit(1), copies)))
            .select(*docs.columns))
