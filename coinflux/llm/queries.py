"""The operators with production parameters on a folder of tables.

Every function takes the session and the folder, reads whole tables and returns one row
per document, page or vector.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinflux.llm import (embedding_dedup, filter_audit, jaccard_join, lexical_search, licences, line_dedup,
                          lm_score, mixing, nearest_vectors, packing, personal_data, quality, sentencepiece_codec)
from coinflux.llm.tables import written


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents linked by 90 % equal three-word shingles."""
    return jaccard_join.similar_documents(_table(spark, sf_dir, "documents"), n=3, percent=90)


def licence_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence mentions of each document: counts and positions of the fixed phrases, and the
    labels of all detections."""
    d = F.col("found.detections")
    phrases = F.filter(d, lambda x: x["phrase"])
    starts = F.transform(phrases, lambda x: x["first_word"])
    labels = lambda x: F.array_join(F.array_sort(F.array_distinct(F.transform(x, lambda y: y["label"]))), ",")
    docs = _table(spark, sf_dir, "documents").select("doc_id", licences.detections(F.col("text")).alias("found"))
    return docs.select(
        "doc_id", "found.n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(d).alias("labels"),
        F.coalesce(F.array_max(F.transform(d, lambda x: x["confidence"])), F.lit(0.0)).alias("score"))


def mixing_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often to read each document so that the languages' expected token totals have
    smoothed shares."""
    docs = _table(spark, sf_dir, "documents")
    domains = mixing.fit_domains(docs, "doc_id", "text", "lang")
    members = mixing.posteriors(docs, domains).select("doc_id", "source", "tokens", "domain_p").checkpoint()
    rate = mixing.fit_rates(members, domains, mixing.smoothed_targets(members, domains))
    return members.withColumn("rate", rate).withColumn("copies", mixing.copies(F.col("rate"), "doc_id"))


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Embeddings linked to others of their label by a cosine of at least 0.98."""
    return embedding_dedup.near_duplicates(_table(spark, sf_dir, "embeddings"), threshold=0.98)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of each document: counts of the strict forms and all spans."""
    docs = _table(spark, sf_dir, "documents")
    model = personal_data.fit(docs)
    certain = F.filter("spans", lambda x: x["certain"])
    number = lambda kind: F.size(F.filter(certain, lambda x: x["kind"] == kind)).cast("long")
    counts = [number(kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    return (docs.select("doc_id", personal_data.spans(F.col("text"), model).alias("spans"))
            .select("doc_id", *counts, F.sha2(_joined(certain), 256).alias("base_sha256"),
                    _joined(F.col("spans")).alias("spans")))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of each document, learnt from labels outside the held-out fifth."""
    held_out = lambda: F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = _table(spark, sf_dir, "documents")
    forest = quality.fit(docs, _table(spark, sf_dir, "labels").filter(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"), quality.score(F.col("text"), forest).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def lm_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much closer each document is to the documents labelled good than to all."""
    docs = _table(spark, sf_dir, "documents")
    good = (_table(spark, sf_dir, "labels").filter("quality = 1 and toxic = 0").select("doc_id").distinct()
            .withColumn("good", F.lit(True)))
    return lm_score.differences(docs.join(good, "doc_id", "left"), F.col("good"))


def token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    coded = _table(spark, sf_dir, "documents").select(
        "doc_id", sentencepiece_codec.round_trip(F.col("text")).alias("coded"))
    return coded.select(
        "doc_id", F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.replace(F.col("coded.ids").cast("string"), F.lit(", "), F.lit(",")), F.lit("[]")), 256)
        .alias("ids_sha256"),
        F.sha2("coded.text", 256).alias("decoded_sha256"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    rows = _table(spark, sf_dir, "embeddings")
    return nearest_vectors.search(rows.filter("vec_id % 20 = 0"), rows, k=20)


def page_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The text of each web page without the lines that its host repeats."""
    pages = _table(spark, sf_dir, "pages").select(
        "page_id", line_dedup.host(F.col("url")).alias("host"), line_dedup.page_text(F.col("html")).alias("text"))
    return line_dedup.drop_boilerplate(written(pages), "page_id", "host")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of 1,024 tokens, with a checksum of each
    piece's token ids."""
    packed = packing.pack(_table(spark, sf_dir, "documents"), "doc_id", "text")
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five text filters remove from each source, in every order they can be applied in."""
    docs = _table(spark, sf_dir, "documents")
    failing = filter_audit.failing_ids(docs, "doc_id", "text")
    return filter_audit.audit(docs, "doc_id", "source", failing, _table(spark, sf_dir, "labels"))


def documents_like_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    rows = lexical_search.index(_table(spark, sf_dir, "documents"), "doc_id", "text")
    return lexical_search.search(_table(spark, sf_dir, "benchmark"), "item_id", "text", rows, k=10)
