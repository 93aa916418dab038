"""From raw documents to token ids for training a language model.

Each stage takes the documents that the one before it kept and returns documents with the
same columns; the last adds the token ids. Every stage's result is written as Parquet and
read again, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinflux.llm import jaccard_join, line_dedup, mixing, quality, sentencepiece_codec
from coinflux.llm.tables import written


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on the labelled ones, rejects."""
    forest = quality.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.filter(quality.score(F.col("text"), forest) >= 0.3)


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that a source repeats in many of its documents."""
    cleaned = line_dedup.drop_boilerplate(docs, "doc_id", "source")
    return cleaned.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id of each group of near duplicates (five-word shingles, 80 %).
    Documents without an id belong to no group and stay; of rows with the same id, the one
    whose columns come first in order stays.

    Only ids to drop are joined to the documents, so texts are not shuffled while these are few.
    """
    groups = jaccard_join.similar_documents(docs, n=5, percent=80)
    ids = groups.filter("doc_id is not null").groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("component_id").alias("first"))
    special = written(ids.filter("rows > 1 or first < doc_id"))
    others = [c for c in docs.columns if c != "doc_id"]
    repeated = (docs.join(special.filter("first = doc_id"), "doc_id", "left_semi")
                .groupBy("doc_id").agg(F.min(F.struct(*others)).alias("row")).select("doc_id", "row.*"))
    return docs.join(special, "doc_id", "left_anti").unionByName(repeated)


def mixed_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of rarer languages until the languages' token totals have smoothed
    shares; every document is kept at least once."""
    domains = mixing.fit_domains(docs, "doc_id", "text", "lang")
    members = written(mixing.posteriors(docs, domains))
    rate = mixing.fit_rates(members, domains, mixing.smoothed_targets(members, domains), lowest=1.0)
    copies = mixing.copies(rate, "doc_id", "text")
    return members.withColumn("copy", F.explode(F.sequence(F.lit(1), copies))).select(*docs.columns)


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of each text."""
    return docs.withColumn("token_ids", sentencepiece_codec.encode(F.col("text")))


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_boilerplate),
    ("near duplicates", one_of_each_group),
    ("mixing", mixed_languages),
    ("token ids", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs
