"""Ranked lexical search with hashed max-sketches.

A document's impact for a term grows with the term's frequency, so its sketch keeps, in each
of a few hashed cells a term, the largest frequency of the terms that fall there. Cells of a
query's terms, looked up for many queries at once, then give an upper bound of the
document's score. Documents are scored exactly in the order of falling bounds: first the
highest bounds of each query, then all that can still beat its k-th best score.

Terms are runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case. A
document with n terms has length m = 10 + (90 * n * N) div L, where N documents with terms
hold L terms; a term in df documents weighs w = floor(1000 * ln((2N + 2) / (2df + 1))); the
score sums w * ((10^9 * tf) div (1000 * tf + 8m)) over the query's different terms.

Rows that share a query id are one query with the terms of all. Every row of the documents
counts as one; rows that share an id are ranked one by one, rows without an id never. Texts
that are null or have no term match nothing.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinflux.llm.tables import written

#: Bytes to lower case; those outside terms become spaces. Bytes of non-ASCII characters stay.
FOLDED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Sketch bytes for each different term; each byte holds a cell of two hashes, four bits each.
CELLS = 8
#: A frequency that a cell cannot hold counts as unlimited; its impact stays below LIMIT.
MOST, LIMIT = 15, 1_000_000
#: Query terms handled in one pass, highest bounds of a query scored first, documents of a block.
BLOCK_TERMS, FIRST, SLICE = 20_000, 32, 256
#: Candidates up to this number are sent to the tasks; more are joined.
SMALL = 1_000_000


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(FOLDED).split()


def _hashes(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes of each word."""
    h = np.fromiter(map(crc32, words), dtype=np.uint64, count=len(words))
    mixed = h * np.uint64(0x9E3779B97F4A7C15)
    return mixed >> np.uint64(40), (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(40)


def sketch(words: list[bytes], counts: list[int]) -> bytes:
    """The largest count in each cell, for two hashes; their number is a power of two."""
    width = 1 << max(3, (CELLS * len(words) - 1).bit_length())
    cells, held = np.zeros((2, width), dtype=np.uint8), np.minimum(counts, MOST)
    for row, h in zip(cells, _hashes(words)):
        np.maximum.at(row, (h % np.uint64(width)).astype(np.int64), held)
    return (cells[0] | cells[1] << 4).tobytes()


def index(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """A stored row for each document with terms: ``id``, ``n`` (all terms), its different
    ``terms`` with their ``counts``, and its ``sketch``."""
    kind = docs.schema[doc_id].dataType.simpleString()

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), SLICE):
                out = []
                for key, content in batch.iloc[at:at + SLICE].itertuples(index=False, name=None):
                    if found := Counter(terms(content)):
                        words, counts = list(found), list(found.values())
                        out.append((key, sum(counts), [w.decode("utf-8", "replace") for w in words], counts,
                                    sketch(words, counts)))
                yield pd.DataFrame(out, columns=["id", "n", "terms", "counts", "sketch"]).astype(
                    {"id": batch.dtypes.iloc[0]})

    return written(docs.select(doc_id, text).filter(F.col(text).isNotNull()).mapInPandas(
        rows, f"id {kind}, n long, terms array<string>, counts array<int>, sketch binary"))


class Queries:
    """A block of queries: ``weights`` has each query's terms with their weights."""

    def __init__(self, weights: list[dict[str, int]], documents: int, length: int):
        self.weights, self.documents, self.length = weights, documents, length
        every = sorted({t for w in weights for t in w})
        place = {t: k for k, t in enumerate(every)}
        self.hashes = _hashes([t.encode() for t in every])
        self.terms = np.array([place[t] for w in weights for t in w], dtype=np.int64)
        self.factors = np.array([x for w in weights for x in w.values()], dtype=np.int64)
        self.starts = np.cumsum([0, *map(len, weights)])[:-1]
        #: Documents handled at once, fewer for a query of very many terms.
        self.slice = max(1, SLICE * BLOCK_TERMS // max(BLOCK_TERMS, len(self.terms)))

    def norm(self, n):
        """A document's length relative to the mean, in hundredths with a base of ten."""
        return 10 + 90 * n * self.documents // self.length

    def bounds(self, n: np.ndarray, sketches: list[bytes]) -> np.ndarray:
        """Documents by queries: no score is above its bound."""
        out = np.empty((len(n), len(self.weights)), dtype=np.int64)
        widths = np.array([len(s) for s in sketches])
        for width in np.unique(widths):
            own = np.flatnonzero(widths == width)
            cells = np.frombuffer(b"".join([sketches[k] for k in own]), dtype=np.uint8).reshape(len(own), width)
            a, b = ((h % np.uint64(width)).astype(np.int64) for h in self.hashes)
            most = np.minimum(cells[:, a] & MOST, cells[:, b] >> 4)
            doc, term = np.nonzero(most)
            count = most[doc, term].astype(np.int64)
            impact = np.zeros(most.shape, dtype=np.int64)
            impact[doc, term] = np.where(count == MOST, LIMIT,
                                         10 ** 9 * count // (1000 * count + 8 * self.norm(n[own])[doc]))
            out[own] = np.add.reduceat(impact[:, self.terms] * self.factors, self.starts, axis=1)
        return out

    def score(self, query: int, n: int, found: dict[str, int]) -> int:
        m = self.norm(n)
        return sum(w * (10 ** 9 * found[t] // (1000 * found[t] + 8 * m))
                   for t, w in self.weights[query].items() if t in found)


def _best(rows: DataFrame, value: str, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc(value), "id")
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _highest_bounds(rows: DataFrame, queries: Queries, k: int) -> DataFrame:
    """The k documents with the highest bounds above 0 of each query; each task passes on its own
    k at most."""
    def top(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None
        for batch in batches:
            for at in range(0, len(batch), queries.slice):
                part = batch.iloc[at:at + queries.slice]
                bounds = queries.bounds(part["n"].to_numpy(), part["sketch"].tolist()).T
                ids = np.broadcast_to(part["id"].to_numpy(), bounds.shape)
                if kept:
                    bounds, ids = np.hstack([kept[0], bounds]), np.hstack([kept[1], ids])
                best = np.lexsort((ids, -bounds), axis=1)[:, :k]
                kept = np.take_along_axis(bounds, best, 1), np.take_along_axis(ids, best, 1)
        if kept:
            query, place = np.nonzero(kept[0])
            yield pd.DataFrame({"query": query, "id": kept[1][query, place], "bound": kept[0][query, place]})

    kind = rows.schema["id"].dataType.simpleString()
    return _best(rows.select("id", "n", "sketch").mapInPandas(top, f"query int, id {kind}, bound long"), "bound", k)


def _able_to_win(rows: DataFrame, queries: Queries, least: list[tuple[int, int | None]]) -> DataFrame:
    """Every document whose bound would rank it above the (score, id) in ``least`` of a query."""
    scores = np.array([s for s, _ in least], dtype=np.int64)

    def able(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), queries.slice):
                part = batch.iloc[at:at + queries.slice]
                bounds, ids = queries.bounds(part["n"].to_numpy(), part["sketch"].tolist()), part["id"].to_numpy()
                doc, query = np.nonzero((bounds >= scores) & (bounds > 0))
                wins = [bounds[d, q] > scores[q] or least[q][1] is None or ids[d] < least[q][1]
                        for d, q in zip(doc, query)]
                yield pd.DataFrame({"query": query, "id": ids[doc]})[np.array(wins, dtype=bool)]

    kind = rows.schema["id"].dataType.simpleString()
    return rows.select("id", "n", "sketch").mapInPandas(able, f"query int, id {kind}")


def _scored(rows: DataFrame, queries: Queries, pairs: DataFrame) -> DataFrame:
    """Exact scores above 0 of (query, id) pairs."""
    wanted = pairs.groupBy("id").agg(F.collect_set("query").alias("queries"))
    if pairs.count() <= SMALL:
        wanted = F.broadcast(wanted)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = [(q, key, queries.score(q, n, found)) for key, n, words, counts, own in
                   batch.itertuples(index=False, name=None)
                   for found in [dict(zip(words, counts.tolist()))] for q in own.tolist()]
            yield pd.DataFrame(out, columns=["query", "id", "score"]).astype({"id": batch.dtypes.iloc[0]})

    kind = rows.schema["id"].dataType.simpleString()
    found = rows.join(wanted, "id").select("id", "n", "terms", "counts", "queries")
    return found.mapInPandas(score, f"query int, id {kind}, score long").filter("score > 0")


def _query_terms(items: DataFrame, item_id: str, text: str) -> DataFrame:
    @F.pandas_udf("array<string>")
    def split(texts: pd.Series) -> pd.Series:
        return pd.Series([[t.decode() for t in dict.fromkeys(terms(x))] for x in texts], dtype=object)

    return written(items.select(F.col(item_id).alias("item"), F.explode(split(F.col(text))).alias("term")).distinct())


def search(items: DataFrame, item_id: str, item_text: str, rows: DataFrame, k: int = 10) -> DataFrame:
    """The k best documents of an :func:`index` for each query, best first, ties by smaller id:
    ``item_id``, ``rank``, ``doc_id`` and ``score``. Queries go through in blocks, each small
    enough for every task to hold."""
    spark = rows.sparkSession
    wanted = _query_terms(items, item_id, item_text)
    schema = f"query int, item_id {items.schema[item_id].dataType.simpleString()}"
    documents, length = rows.agg(F.count(F.lit(1)), F.sum("n")).first()
    blocks = -(-wanted.count() // BLOCK_TERMS) if documents else 0
    named, result = rows.filter("id is not null"), None
    for block in range(blocks):
        own = wanted.filter(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block)
        held = (rows.select(F.explode("terms").alias("term")).join(F.broadcast(own.select("term").distinct()), "term")
                .groupBy("term").agg(F.count(F.lit(1)).alias("df")))
        weights: dict = {}
        for item, term, df in own.join(held, "term").select("item", "term", "df").collect():
            weights.setdefault(item, {})[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
        if not weights:
            continue
        queries = Queries(list(weights.values()), documents, length)
        first = written(_highest_bounds(named, queries, FIRST + k).select("query", "id"))
        scored = written(_scored(named, queries, first))
        least = [(0, None)] * len(weights)
        for query, key, score in _best(scored, "score", k).filter(F.col("rank") == k).select("query", "id", "score").collect():
            least[query] = score, key
        more = written(_able_to_win(named, queries, least).join(first, ["query", "id"], "left_anti"))
        best = _best(scored.unionByName(_scored(named, queries, more)), "score", k)
        names = spark.createDataFrame(list(enumerate(weights)), schema)
        found = written(best.join(F.broadcast(names), "query").select(
            "item_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("doc_id"), "score"))
        result = found if result is None else result.unionByName(found)
    empty = f"{schema.removeprefix('query int, ')}, rank int, doc_id {rows.schema['id'].dataType.simpleString()}, score long"
    return spark.createDataFrame([], empty) if result is None else result
