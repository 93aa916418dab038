"""Mixing documents to target weights by soft domain membership.

A classifier fitted on labelled rows gives every document a probability for each domain.
A document read r times adds r * tokens * probability to each domain. The rates r are
fitted by projected gradient steps on the squared distance between these expected totals
and the targets, weighted by the domains' present totals. Each step needs only one sum per
domain over all documents: a rate is a function of the document's probabilities and of the
steps so far, so nothing per document is stored between steps.

Only DataFrame functions and Spark ML's transformers are used. A null or empty text has no
tokens; its probabilities are those of a text without known words. Domains without any
expected tokens cannot be raised and are left out of the fit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents used for fitting the classifier, about, and how many of each domain at
#: least, as far as it has them.
TRAINING_ROWS, DOMAIN_ROWS = 10_000, 100


@dataclass(frozen=True)
class Domains:
    names: list[str]
    model: PipelineModel | None


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\s\p{Punct}]+"), lambda w: w != "")


def fit_domains(labelled: DataFrame, id_col: str, text_col: str, domain_col: str,
                training_rows: int = TRAINING_ROWS, features: int = 4096) -> Domains:
    """Fit the domain classifier for all domains of the table on about ``training_rows`` of
    its rows. Rare domains have a larger part of their rows in this sample; weights make up
    for it."""
    known = labelled.select(id_col, text_col, domain_col).filter(F.col(domain_col).isNotNull())
    sizes = {r[0]: r[1] for r in known.groupBy(domain_col).agg(F.count(F.lit(1))).collect()}
    names, total = sorted(sizes), sum(sizes.values())
    if len(names) < 2:
        return Domains(names, None)
    parts = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (
        name, min(1.0, max(training_rows / total, DOMAIN_ROWS / n)))])
    draw = F.pmod(F.xxhash64(id_col, text_col), F.lit(1 << 52)) / F.lit(float(1 << 52))
    rows = (known.withColumn("_part", parts[F.col(domain_col)]).filter(draw < F.col("_part"))
            .select(_words(F.col(text_col)).alias("_words"), F.col(domain_col).alias("_domain"),
                    (1 / F.col("_part")).alias("_weight")))
    indexer = StringIndexerModel.from_labels([str(name) for name in names], "_domain", "_index")
    stages = [indexer,
              HashingTF(inputCol="_words", outputCol="_counts", numFeatures=features),
              Normalizer(inputCol="_counts", outputCol="_features")]
    prepared = Pipeline(stages=stages).fit(rows)
    table = prepared.transform(rows).select("_features", "_index", "_weight").persist()
    model = LogisticRegression(featuresCol="_features", labelCol="_index", weightCol="_weight", regParam=1e-3, maxIter=25,
                               probabilityCol="_p", predictionCol="_best",
                               rawPredictionCol="_raw").fit(table)
    table.unpersist()
    return Domains(names, PipelineModel(stages=[*prepared.stages[1:], model]))


def posteriors(docs: DataFrame, domains: Domains, text_col: str = "text") -> DataFrame:
    """docs with ``tokens`` (words) and ``domain_p``, an array in the order of the names."""
    rows = docs.withColumn("_words", _words(F.col(text_col)))
    if domains.model is None:
        return (rows.withColumn("tokens", F.size("_words").cast("long"))
                .withColumn("domain_p", F.array(*[F.lit(1.0) for _ in domains.names]))
                .select(*docs.columns, "tokens", "domain_p"))
    return domains.model.transform(rows).select(
        *docs.columns, F.size("_words").cast("long").alias("tokens"),
        vector_to_array("_p").alias("domain_p"))


def smoothed_targets(members: DataFrame, domains: Domains, power: float = 0.7) -> dict[str, float]:
    """Token totals with shares proportional to present share ** power, as large as needed
    so that no domain shrinks."""
    now = dict(zip(domains.names, expected_totals(members, F.lit(1.0), len(domains.names))))
    raised = {k: v ** power for k, v in now.items() if v > 0}
    scale = max((now[k] / v for k, v in raised.items()), default=0.0)
    return {k: scale * v for k, v in raised.items()}


def expected_totals(members: DataFrame, rate: Column, k: int) -> list[float]:
    weight = rate * F.col("tokens")
    row = members.agg(*[F.sum(weight * F.col("domain_p")[j]) for j in range(k)]).first() if k else []
    return [float(x or 0.0) for x in row]


def fit_rates(members: DataFrame, domains: Domains, targets: dict[str, float], lowest: float = 0.0,
              tolerance: float = 1e-3, max_steps: int = 40) -> Column:
    """The rate of each document as a column expression over ``domain_p``: at least
    ``lowest``, with expected domain totals within ``tolerance`` of the targets, or as near
    as ``max_steps`` steps come. ``members`` is read once a step; give a written table."""
    rate, k = F.lit(1.0), len(domains.names)
    start = now = expected_totals(members, rate, k)
    for _ in range(max_steps):
        pull = [(now[j] - targets.get(name, 0.0)) / start[j] if start[j] > 0 else 0.0
                for j, name in enumerate(domains.names)]
        if all(abs(x) <= tolerance for x in pull):
            break
        step = sum((F.col("domain_p")[j] * x for j, x in enumerate(pull)), F.lit(0.0))
        rate = F.greatest(F.lit(float(lowest)), rate - step)
        now = expected_totals(members, rate, k)
    return rate


def copies(rate: Column, *identity: str) -> Column:
    """A whole number whose mean over documents is the rate: its fraction is rounded up for
    that share of documents, chosen by a hash of their columns."""
    draw = F.pmod(F.xxhash64(*identity), F.lit(1_000_000)) / 1_000_000
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int")
