"""Approximate nearest neighbours with balanced posting lists.

Centroids are learnt from a bounded sample of the vectors; all vectors are indexed. A
vector goes to the list of its nearest centroid and, near a boundary, to the lists of a few
others about as near; these centroids are found by walking a graph of neighbouring ones in
memory. A query searches the lists of its nearest centroids. How many is measured on the
data: a few queries are compared with all vectors, and as many lists are searched as these
queries need to find the wanted share of their true neighbours. Long lists are cut into parts of bounded size, as are the queries of a list, and
each pair of parts is compared exactly, so a list with a third of all vectors is shared by
many tasks.

Nearness is the inner product. One more coordinate, which makes all indexed vectors equally
long, turns the largest inner product into the smallest distance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinflux.llm.sampling import sample_rows
from coinflux.llm.vectors import usable

#: Vectors from which centroids are learnt, at most.
TRAINING_ROWS = 20_000
#: Queries that are compared with all vectors to choose the number of lists, at most.
TRIAL_QUERIES = 200


@dataclass(frozen=True)
class Centroids:
    """Centroids, each one's nearest others, and a few spread ones where walks begin."""

    points: np.ndarray
    near: np.ndarray
    entries: np.ndarray
    longest: float

    def raised(self, x: np.ndarray) -> np.ndarray:
        """Indexed vectors with the coordinate that makes them equally long."""
        rest = np.maximum(self.longest ** 2 - (x * x).sum(axis=1), 0.0)
        return np.hstack([x, np.sqrt(rest)[:, None]])

    def nearest(self, x: np.ndarray, beam: int, steps: int = 8) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances and numbers of the nearest centroids found by the walk, nearest
        first. All rows of x walk together: each step adds the neighbours of the best."""
        beam = min(beam, len(self.points))
        norms = (self.points ** 2).sum(axis=1)
        seen = np.full((len(x), len(self.points)), np.inf)
        rows, fresh = np.arange(len(x))[:, None], np.tile(self.entries, (len(x), 1))
        for _ in range(steps):
            dots = np.matmul(self.points[fresh], x[:, :, None])[:, :, 0]
            seen[rows, fresh] = norms[fresh] - 2 * dots
            best = np.argpartition(seen, min(3, len(self.points) - 1), axis=1)[:, :4]
            grown = self.near[best].reshape(len(x), -1)
            if np.isfinite(seen[rows, grown]).all():
                break
            fresh = grown
        order = np.argsort(seen, axis=1, kind="stable")[:, :beam]
        return seen[rows, order] + (x * x).sum(axis=1)[:, None], order

    def ranked(self, x: np.ndarray) -> np.ndarray:
        """For each query, the numbers of all centroids, nearest first. Only a query's
        direction matters; it is taken to lie at the vectors' length."""
        x = x * (self.longest / np.sqrt((x * x).sum(axis=1)))[:, None]
        gaps = (self.points ** 2).sum(axis=1) - 2 * x @ self.points[:, :-1].T
        return np.argsort(gaps, axis=1, kind="stable")


def fit(rows: DataFrame, id_col: str, vector_col: str, list_size: int,
        training_rows: int = TRAINING_ROWS, seed: int = 7) -> Centroids | None:
    """Learn one centroid for about ``list_size`` vectors, as far as the sample allows, by
    a few rounds of k-means. None if there are no vectors."""
    total = rows.agg(F.count(F.lit(1)), F.max(F.sqrt(F.aggregate(
        vector_col, F.lit(0.0), lambda a, x: a + x * x)))).first()
    if not total[0]:
        return None
    sample = (rows.join(F.broadcast(sample_rows(rows, id_col, training_rows)), id_col)
              .select(id_col, vector_col).toPandas().sort_values(id_col).head(training_rows))
    return learn(np.stack(sample[vector_col].to_numpy()), total[0], float(total[1]), list_size, seed)


def learn(x: np.ndarray, total: int, longest: float, list_size: int, seed: int = 7) -> Centroids:
    """The numeric part of :func:`fit`, for a sample x of ``total`` vectors."""
    blank = Centroids(np.zeros((0, 1)), np.zeros((0, 0), int), np.zeros(0, int), longest)
    x = np.unique(blank.raised(x), axis=0)
    k = int(np.clip(total // list_size, 1, max(1, len(x) // 8)))
    points = np.random.default_rng(seed).permutation(x)[:k]
    for _ in range(8):
        own = np.concatenate([((points ** 2).sum(1) - 2 * part @ points.T).argmin(1)
                              for part in np.array_split(x, len(x) // 2000 + 1)])
        sizes = np.bincount(own, minlength=k)
        sums = np.zeros_like(points)
        np.add.at(sums, own, x)
        points = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], points)
    gaps = (points ** 2).sum(1) - 2 * points @ points.T
    near = np.argsort(gaps, axis=1, kind="stable")[:, :min(16, k)]
    return Centroids(points, near, np.arange(0, k, max(1, k // 32)), longest)


def _lists(vector: Column, numbers: Callable[[np.ndarray], list[np.ndarray]]) -> Column:
    """The lists of each vector, by a function of a matrix of vectors."""

    @F.pandas_udf("array<int>")
    def lists(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for vectors in batches:
            out = []
            for part in np.array_split(vectors.to_numpy(), len(vectors) // 500 + 1):
                if len(part):
                    out += [own.astype(np.int32) for own in numbers(np.stack(part))]
            yield pd.Series(out, dtype=object)

    return lists(vector)


def _true_neighbours(queries: pd.DataFrame, posted: DataFrame, k: int) -> pd.DataFrame:
    """(query, found): the k nearest of all rows for each of a few queries, with the lists
    they are in. Every task keeps its own k best, so little is shuffled."""
    kind = dict(posted.dtypes)["id"]
    asked, q = queries["id"].to_numpy(), np.stack(queries["vector"].to_numpy())

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: list[list[tuple]] = [[] for _ in asked]
        for batch in batches:
            if not len(batch):
                continue
            ids, lists = batch["id"].to_numpy(), batch["lists"].to_numpy()
            scores = q @ np.stack(batch["vector"].to_numpy()).T
            scores[asked[:, None] == ids] = -np.inf
            n = min(k, len(ids))
            for j, top in enumerate(np.argpartition(-scores, n - 1, axis=1)[:, :n]):
                kept[j] += [(-scores[j, i], ids[i], lists[i]) for i in top if scores[j, i] > -np.inf]
                kept[j] = sorted(kept[j], key=lambda x: x[:2])[:k]
        yield pd.DataFrame({"query": np.arange(len(asked)), "found": [
            [{"s": s, "id": i, "lists": own} for s, i, own in x] for x in kept]})

    rows = posted.mapInPandas(best, f"query int, found array<struct<s:double,id:{kind},lists:array<int>>>")
    return rows.groupBy("query").agg(F.slice(F.array_sort(F.flatten(F.collect_list("found"))), 1, k)
                                     .alias("found")).toPandas()


def lists_needed(queries: DataFrame, posted: DataFrame, centroids: Centroids, k: int, recall: float,
                 trial_queries: int = TRIAL_QUERIES) -> int:
    """The least number of lists in which a bounded sample of the queries finds the wanted
    share of its k nearest rows."""
    sample = (queries.join(F.broadcast(sample_rows(queries, "id", trial_queries)), "id")
              .toPandas().sort_values("id").drop_duplicates("id"))
    if not len(sample):
        return 1
    places = np.argsort(centroids.ranked(np.stack(sample["vector"].to_numpy())), axis=1)
    needed = sorted(int(places[own.query, list(x["lists"])].min()) + 1
                    for own in _true_neighbours(sample, posted, k).itertuples(index=False)
                    for x in own.found)
    return needed[max(0, int(np.ceil(recall * len(needed))) - 1)] if needed else 1


def search(queries: DataFrame, rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
           k: int = 20, list_size: int = 1000, replicas: int = 4, boundary: float = 1.05,
           least_probes: int = 16, recall: float = 0.95, part_size: int = 5_000) -> DataFrame:
    """(query_id, rank, id_col, score): for each query its k nearest rows found by inner
    product, apart from itself; ties go to the smaller id. As many lists are searched as give
    the wanted recall, but at least ``least_probes``. Queries and rows whose vector is
    null, zero or not finite take no part."""
    rows = usable(rows.select(id_col, vector_col), vector_col)
    queries = usable(queries.select(id_col, vector_col), vector_col)
    kind = dict(rows.dtypes)[id_col]
    out = f"query_id {kind}, score array<double>, id array<{kind}>"
    centroids = fit(rows, id_col, vector_col, list_size)
    if centroids is None:
        return rows.sparkSession.createDataFrame([], f"query_id {kind}, rank int, {id_col} {kind}, score double")

    def near_lists(x: np.ndarray) -> list[np.ndarray]:
        gaps, found = centroids.nearest(centroids.raised(x), replicas)
        gaps = np.sqrt(np.maximum(gaps, 0.0))
        return [own[ok] for own, ok in zip(found, gaps <= boundary * gaps[:, :1] + 1e-12)]

    named = [F.col(id_col).alias("id"), F.col(vector_col).alias("vector")]
    posted = rows.select(*named, _lists(F.col(vector_col), near_lists).alias("lists")).checkpoint()
    queries = queries.select(*named)
    probes = max(least_probes, lists_needed(queries, posted, centroids, k, recall))
    posted = posted.select("id", "vector", F.explode("lists").alias("list"))
    asked = queries.withColumn("lists", _lists(F.col("vector"), lambda x: list(centroids.ranked(x)[:, :probes])))
    asked = asked.select("id", "vector", F.explode("lists").alias("list")).checkpoint()

    # one count for each centroid, of which there is a bounded number
    def parts(table: DataFrame) -> Column:
        sizes = {r["list"]: r["count"] // part_size + 1 for r in table.groupBy("list").count().collect()}
        return F.element_at(F.lit([sizes.get(j, 1) for j in range(len(centroids.points))]), F.col("list") + 1)

    row_parts, query_parts = parts(posted), parts(asked)
    draw = lambda n: F.pmod(F.xxhash64("id"), n.cast("long")).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), n.cast("int") - 1))
    posted = posted.withColumn("a", draw(row_parts)).withColumn("b", every(query_parts))
    asked = asked.withColumn("b", draw(query_parts)).withColumn("a", every(row_parts))

    def compare(asked: pd.DataFrame, posted: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(posted):
            posted = posted.sort_values("id")
            ids, x = posted["id"].to_numpy(), np.stack(posted["vector"].to_numpy())
            for query, q in zip(asked["id"], asked["vector"]):
                rough = x @ q
                rough[ids == query] = -np.inf
                n = min(k, len(ids))
                least = np.partition(rough, len(ids) - n)[len(ids) - n]
                slack = 1e-9 * (1.0 + np.abs(rough[np.isfinite(rough)]).max(initial=0.0))
                near = np.flatnonzero((rough >= least - slack) & np.isfinite(rough))
                exact = (x[near] * q).sum(axis=1)  # the same for equal vectors, unlike a product of matrices
                order = np.argsort(-exact, kind="stable")[:k]
                found.append((query, exact[order], ids[near[order]]))
        return pd.DataFrame(found, columns=["query_id", "score", "id"])

    cells = ["list", "a", "b"]
    near = asked.groupBy(*cells).cogroup(posted.groupBy(*cells)).applyInPandas(compare, out)
    pairs = F.flatten(F.collect_list(F.transform(
        F.arrays_zip("score", "id"), lambda x: F.struct((-x["score"]).alias("s"), x["id"].alias("id")))))
    best = near.groupBy("query_id").agg(F.array_sort(F.array_distinct(pairs)).alias("found"))
    return best.select("query_id", F.posexplode(F.slice("found", 1, k)).alias("rank", "x")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), F.col("x.id").alias(id_col),
        (-F.col("x.s")).alias("score"))
