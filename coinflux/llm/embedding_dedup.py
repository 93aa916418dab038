"""Near-duplicate embeddings by sorted projection passes.

In each pass the vectors are ordered by group and by the signs of their projections on
random directions, read as one string of bits; similar vectors come to stand near each
other. Every vector is compared with its neighbours in a window of that order, and beyond
the window with all vectors that have the same bits. The order is cut into blocks as long as
the window, and two blocks at a time are compared, so a long run of alike vectors is shared by
many tasks, each with a bounded number of rows. The links of all passes together form the components.

A pair that meets in several passes is counted in the first one only: a vector carries its
place in every pass, so this is known where the pair is compared and no pair leaves its
task. Equal vectors are collapsed first and counted by their number.

Only pairs of the same non-null group whose exact cosine (in double precision) reaches the
threshold are linked. Null and zero vectors, and those with null or non-finite components,
have no links. Rows with the same id and vector are counted as separate vectors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinflux.llm.vectors import forest, usable
from coinflux.operators.clusters import components

BITS = 24


def _bits(rows: DataFrame, passes: int, seed: int) -> DataFrame:
    """rows (id, vector) with one number of BITS sign bits for each pass."""

    @F.pandas_udf("array<int>")
    def bits(vectors: pd.Series) -> pd.Series:
        x = np.stack(vectors.to_numpy()) if len(vectors) else np.zeros((0, 1))
        planes = np.random.default_rng(seed).standard_normal((x.shape[1], passes * BITS))
        signs = (x @ planes > 0).reshape(len(x), passes, BITS)
        return pd.Series(list((signs @ (1 << np.arange(BITS)[::-1])).astype(np.int32)), dtype=object)

    return rows.withColumn("bits", bits("vector"))


def _places(rows: DataFrame, number: int) -> DataFrame:
    """(id, pass, place): the place of each vector in the order of one pass, over all
    partitions. The ordered rows are written once, so places are counted on fixed rows."""
    key = F.col("bits")[number]
    ordered = (rows.select("id", "group", key.alias("key")).repartitionByRange("group", "key", "id")
               .sortWithinPartitions("group", "key", "id")
               .withColumn("_at", F.monotonically_increasing_id()).checkpoint())
    part, within = F.shiftright("_at", 33), F.col("_at").bitwiseAND((1 << 33) - 1)
    sizes = ordered.groupBy(part.alias("part")).count().collect()  # one row for each partition
    before, total = {}, 0
    for part_id, size in sorted((r["part"], r["count"]) for r in sizes):
        before[part_id], total = total, total + size
    if not before:
        return ordered.select("id", F.lit(number).alias("pass"), F.lit(0).cast("long").alias("place"))
    offsets = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])
    return ordered.select("id", F.lit(number).alias("pass"),
                          (offsets[part.cast("int")] + within).cast("long").alias("place"))


def _block_pairs(full: DataFrame, window: int) -> DataFrame:
    """The vectors of each pass once for every pair of blocks (a, b) they are compared in:
    their own block with its neighbours and with all others that their run of equal bits
    reaches."""
    at = full.select("*", F.posexplode("places").alias("pass", "place")).withColumn(
        "key", F.col("bits")[F.col("pass")])
    runs = at.groupBy("group", "pass", "key").agg(F.min("place").alias("start"), F.max("place").alias("end"))
    block = lambda place: F.floor(F.col(place) / window)
    own = F.col("own")
    later = F.transform(F.sequence(own + 1, F.greatest(own + 1, block("end"))),
                        lambda b: F.struct(own.alias("a"), b.alias("b")))
    earlier = F.transform(F.sequence(F.least(own - 1, block("start")), own - 1),
                          lambda a: F.struct(a.alias("a"), own.alias("b")))
    return (at.join(runs, ["group", "pass", "key"]).withColumn("own", block("place"))
            .select("id", "group", "vector", "copies", "bits", "places", "pass", "own",
                    F.explode(F.concat(later, earlier)).alias("pair"))
            .select("*", "pair.a", "pair.b").drop("pair").filter("a >= 0"))


def near_duplicates(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    group_col: str = "label", threshold: float = 0.98, passes: int = 6,
                    window: int = 1000, seed: int = 7) -> DataFrame:
    """One row per row of ``rows``: id_col, n_links (other vectors linked directly),
    component_id (smallest id reachable by links) and kept (it is that id)."""
    plain = rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"),
                        F.col(group_col).alias("group"))
    same = (usable(plain.filter("group is not null"), "vector").groupBy("group", "vector")
            .agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
            .withColumn("id", F.xxhash64("group", "vector")).checkpoint())
    keyed = _bits(same.drop("first_id"), passes, seed).checkpoint()
    places = _places(keyed, 0)
    for number in range(1, passes):
        places = places.unionByName(_places(keyed, number))
    places = places.groupBy("id").agg(F.transform(
        F.array_sort(F.collect_list(F.struct("pass", "place"))), lambda x: x["place"]).alias("places"))
    full = keyed.join(places, "id")

    def compare(table: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values("id", ignore_index=True)
        number, a, b = int(table["pass"][0]), table["a"][0], table["b"][0]
        first = (table["own"] == a).to_numpy()
        x = np.stack(table["vector"].to_numpy())
        x = x / np.abs(x).max(axis=1, keepdims=True)  # squares of very long vectors overflow
        x /= np.sqrt((x * x).sum(axis=1))[:, None]
        bits, places = np.stack(table["bits"].to_numpy()), np.stack(table["places"].to_numpy())
        group = table["group"].to_numpy()
        linked = (x @ x.T >= threshold) & (group[:, None] == group)
        np.fill_diagonal(linked, False)
        # pairs inside a block are compared together with the next block only
        linked &= (first[:, None] | first) if b == a + 1 else (first[:, None] != first)
        met = lambda k: ((np.abs(places[:, k, None] - places[:, k]) < window)
                         | (bits[:, k, None] == bits[:, k]))
        linked &= met(number)
        fresh = linked.copy()
        for k in range(number):
            fresh &= ~met(k)
        copies = table["copies"].to_numpy()
        root = forest(linked)
        return pd.DataFrame({"id": table["id"], "links": fresh @ copies,
                             "root": table["id"].to_numpy()[root]})

    found = (_block_pairs(full, window).groupBy("pass", "a", "b").applyInPandas(compare, "id bigint, links bigint, root bigint")
             .filter("links > 0 or root != id").checkpoint())
    edges = found.filter("root != id").select(F.col("root").alias("u"), F.col("id").alias("v")).distinct()
    joined = components(edges).withColumnsRenamed({"node": "id"})
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    members = (same.join(links, "id", "left").join(joined, "id", "left")
               .withColumn("root", F.coalesce("root", "id")))
    smallest = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = members.join(smallest, "root").select(
        "group", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        "component_id")
    typed = plain.withColumn("vector", F.col("vector").cast("array<double>"))
    return typed.join(classes, ["group", "vector"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        (F.coalesce("component_id", "id") == F.col("id")).alias("kept"))
