"""Exact self-join of documents by the Jaccard similarity of their word n-grams.

The Jaccard distance is a metric, which the join uses to cut the documents into regions
that are joined on their own:

1. Documents with equal sets are collapsed; the smallest id stands for them.
2. A set is cut into slices by the hashes of its members, more slices than a similar set
   can differ in. Similar sets therefore agree in a slice, and documents that share one of
   their first slice keys are connected to families. No link leaves its family.
3. A family too large for one task is cut by the sizes of its sets, then gets pivots.
   Documents similar to a pivot are linked to it, and those that meet through pivots are tied:
   they need no comparison with each other. Once few documents are loose, they are compared
   with all others, in blocks.
4. Until then the pivots' nearest documents form Voronoi regions. A document also enters the
   region of every pivot that is at most twice the distance threshold farther than its
   nearest: by the triangle inequality it meets all its similar documents. Regions that are
   still too large get pivots again; one that pivots neither shrink nor tie is cut into
   blocks, and each two blocks are joined.
5. In a region all sets are compared exactly. Only the links needed to connect the region's
   documents leave the task, never all pairs.

Null and empty texts have no n-grams and are linked with nothing; a text with fewer words
than n has its whole sequence as one n-gram. Rows with the same id belong together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinflux.llm.vectors import forest
from coinflux.operators.clusters import components
from coinflux.sources.sinks import written

#: Documents whose keys are held at once.
SLICE = 1000
#: Bytes of a slice key that are compared, and set members for each bucket of keys.
KEY_BYTES, BUCKET = 5, 500_000
#: Rows of a region that are placed among its pivots at once.
PLACED = 2000
_RANDOM = np.random.default_rng(20_240_601)
_BYTE = _RANDOM.integers(0, 2 ** 64, 256, dtype=np.uint64)
_ODD = _RANDOM.integers(0, 2 ** 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Another well-spread 64-bit number for each number."""
    x = (x ^ (x >> np.uint64(31))) * _ODD[salt % 32]
    x = (x ^ (x >> np.uint64(29))) * _ODD[32 + salt % 32]
    return x ^ (x >> np.uint64(32))


def _word_hashes(text: str | None) -> np.ndarray:
    """Hashes of the words between white space, with A-Z in lower case."""
    raw = np.frombuffer((text or "").encode("utf-8", "replace").lower(), np.uint8)
    inside = ~((raw == 32) | ((raw >= 9) & (raw <= 13)))
    if not inside.any():
        return np.zeros(0, np.uint64)
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    marks = np.zeros(len(raw), np.int64)
    marks[starts] = starts
    at = np.where(inside, np.arange(len(raw)) - np.maximum.accumulate(marks), 0)
    power = np.cumprod(np.full(int(at.max()) + 1, _ODD[0]), dtype=np.uint64)
    value = np.where(inside, _BYTE[raw] * power[at], np.uint64(0))
    return _mixed(np.add.reduceat(value, starts))


def shingles(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct hashes of a text's word n-grams."""
    words = _word_hashes(text)
    if not len(words):
        return words
    size = min(n, len(words)) if len(words) >= n else len(words)
    total = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        total = _mixed(total + words[k:k + len(total)], k)
    return np.unique(total)


@cache
def slicing(percent: int) -> list[tuple[int, int, int]]:
    """(first size, slices, differences) of each class of set sizes. Two sets of which the
    smaller is in the class and that are similar enough differ in so many members at most."""
    found, low = [], 1
    # wider classes mean fewer keys, but slices of few members, which unlike documents share
    width = min(max(percent / max(100 - percent, 1) / 3.2, 1.25), 1.5)
    while low < 2 ** 40:
        high = max(low + 1, int(low * width))
        most = (high - 1) * (100 - percent) // percent
        slices = most + 2
        for _ in range(20):  # leave room for slices that are empty
            slices = min(2 * most + 2, most + 2 + int(1.5 * slices * np.exp(-low / slices))) if most else 1
        if most and low < 5 * slices:  # and for slices of one member, whose keys come last
            slices += slices // 5
        found.append((low, slices, most))
        low = high
    return found


def slice_keys(members: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which any two similar, unequal sets share one.

    A set has a key for every slice that is not empty, in each size class that the smaller of
    two similar sets can be in. If all but d keys of both sets agree, the first common key is
    among the d + 1 first keys of either in any fixed order, so no others are needed. Two similar sets differ in
    at most (100 - percent) / percent of the smaller one's size, and in at most
    (100 - percent) / (100 + percent) of the sum of both sizes.
    """
    classes, n, keys = slicing(percent), len(members), []
    last = int(np.searchsorted([c[0] for c in classes], n, side="right")) - 1
    smallest = -(-n * percent // 100)
    for number in range(last, -1, -1):
        low, slices, most = classes[number]
        if number < last and classes[number + 1][0] <= smallest:
            break
        if not most:
            continue  # so small sets are similar only if they are equal
        if number == last:
            differ = n * (100 - percent) // percent
        else:  # the other set is the smaller one, and of this class
            differ = (n + classes[number + 1][0] - 1) * (100 - percent) // (100 + percent)
        needed = min(most, differ) + 1
        for salt in range(1, 9):
            own = np.sort(_mixed(members, salt))
            place = ((own >> np.uint64(32)) * np.uint64(slices)) >> np.uint64(32)
            starts = np.flatnonzero(np.diff(place, prepend=np.uint64(2 ** 63)))
            tag = _mixed(place[starts] + np.uint64((number * 16 + salt) << 32), 9)
            found = _mixed(np.add.reduceat(_mixed(own, 10), starts) ^ tag, 11)
            # unlike documents rarely share all members of a large slice
            keys.append(found[np.lexsort((found, -np.diff(starts, append=n)))][:needed])
            if len(starts) >= needed:
                break  # similar sets agree in a slice that is not empty
        else:
            keys.append(np.sort(_mixed(members, 12))[:needed])
    return np.unique(np.concatenate(keys)) if keys else np.zeros(0, np.uint64)


def similar(sets: list[np.ndarray], percent: int, width: int = 4096) -> np.ndarray:
    """Matrix of the pairs with 100 * intersection >= percent * union."""
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    keep = times[column] > 1
    renumbered = np.cumsum(times > 1) - 1
    row, column = row[keep], renumbered[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(sets), len(sets)))
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [first, first + width])
        part = np.zeros((len(sets), width), np.float32)
        part[row[a:b], column[a:b] - first] = 1.0
        shared += part @ part.T
    return 100 * shared >= percent * (sizes[:, None] + sizes - shared)


def _longs(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


def _packed(numbers: np.ndarray, width: int) -> bytes:
    """The lowest ``width`` bytes of each number."""
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _unpacked(data: bytes, width: int) -> np.ndarray:
    out = np.zeros((len(data) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(data, np.uint8).reshape(-1, width)
    return out.view("<u8").ravel()


def _dealt(keys: np.ndarray, nodes: np.ndarray, buckets: int) -> pd.DataFrame:
    """Keys and the node of each, packed into one row for each bucket of keys. Of a key, its
    bucket and KEY_BYTES bytes are kept; should two keys become equal, more sets are compared."""
    order = np.lexsort((keys, keys % np.uint64(buckets)))
    keys, nodes = keys[order], nodes[order]
    bucket, starts = np.unique(keys % np.uint64(buckets), return_index=True)
    first = nodes.min(initial=np.iinfo(np.int64).max)
    steps = (nodes - first).view(np.uint64)
    width = max(1, (int(steps.max(initial=0)).bit_length() + 7) // 8)
    part = [slice(a, b) for a, b in zip(starts, [*starts[1:], len(keys)])]
    return pd.DataFrame({"bucket": bucket.astype(np.int64), "first": first, "width": width,
                         "keys": [_packed(keys[x] >> np.uint64(64 - 8 * KEY_BYTES), KEY_BYTES) for x in part],
                         "nodes": [_packed(steps[x], width) for x in part]})


def _meeting(rows: pd.DataFrame) -> pd.DataFrame:
    """Links (u, v) from the least node of each key of a bucket to its others."""
    keys = np.concatenate([_unpacked(x, KEY_BYTES) for x in rows["keys"]])
    nodes = np.concatenate([_longs(_unpacked(x, width)) + first
                            for x, width, first in zip(rows["nodes"], rows["width"], rows["first"])])
    order = np.argsort(keys, kind="stable")
    keys, nodes = keys[order], nodes[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    least = np.repeat(np.minimum.reduceat(nodes, starts), np.diff(starts, append=len(keys)))
    return pd.DataFrame({"u": least, "v": nodes})[least < nodes].drop_duplicates()


def _overlaps(sets: list[np.ndarray], sizes: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """Matrix of how many members each set shares with each of the others."""
    own, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    shared = np.zeros((len(sets), len(others)), np.int64)
    for k, x in enumerate(others):
        at = np.minimum(np.searchsorted(x, own), len(x) - 1)
        shared[:, k] = np.bincount(row[x[at] == own], minlength=len(sets))
    return shared


def _hub(groups: list[dict], pivots: int) -> tuple[int, int]:
    """Pivots that rows connect with each other and with the tied rows, as a bit mask, and the
    number of rows that stay loose. groups: rows by tied, near (mask of similar pivots)."""
    parts = []  # masks of connected pivots; bit ``pivots`` stands for the tied rows
    for x in groups:
        own = x["near"] | (x["tied"] << pivots)
        apart = [p for p in parts if not p & own]
        for p in parts:
            own |= p if p & own else 0
        parts = [*apart, own] if own else apart
    rows = lambda mask: sum(x["rows"] for x in groups if x["tied"] << pivots & mask or x["near"] & mask)
    hub = max(parts, key=lambda p: (p >> pivots, rows(p), p), default=0)
    return hub, sum(x["rows"] for x in groups) - rows(hub)


def _regions(sets: DataFrame, percent: int, limit: int, pivots: int = 8) -> tuple[DataFrame, DataFrame | None]:
    """Steps 3 and 4 for sets (id, members, region): regions of about ``limit`` rows, in which
    all sets are to be compared, and the links (u, v) that pivots found."""
    window = 2 * (1 - percent / 100) + 1e-9

    def placed(key: tuple, rows: pd.DataFrame, centres: pd.DataFrame) -> pd.DataFrame:
        sizes = np.array([len(x) for x in rows["members"]], np.int64)
        if len(centres):
            shared = _overlaps(list(rows["members"]), sizes, list(centres["members"]))
            union = sizes[:, None] + np.array([len(x) for x in centres["members"]]) - shared
            gaps = 1.0 - shared / union
            near = ((100 * shared >= percent * union) << np.arange(len(centres))).sum(axis=1)
            homes = [np.flatnonzero(x) for x in gaps <= gaps.min(axis=1, keepdims=True) + window]
        else:
            near, homes = 0, [np.zeros(1, np.int64)] * len(rows)
        pivots = list(centres["id"]) or None
        return rows.drop(columns="part").assign(homes=homes, near=near, pivots=[pivots] * len(rows))

    @F.pandas_udf("hub int, still_loose bigint")
    def joined(groups: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_hub(list(x), pivots) for x in groups], columns=["hub", "still_loose"])

    done, links, by_size = None, None, False
    columns = ["id", "members", "region"]
    sets = sets.withColumn("tied", F.lit(0))
    while True:
        # sums are written before they are joined: Spark can then split a region's rows
        sets = sets.checkpoint()
        sizes = (sets.groupBy("region").agg(F.count(F.lit(1)).alias("rows"), F.sum(1 - F.col("tied")).alias("loose"))
                 .filter(F.col("rows") > limit).checkpoint())
        small = sets.join(sizes, "region", "left_anti").select(columns)
        done = small if done is None else done.unionByName(small)
        if sizes.isEmpty():
            return done, links
        large = sets.join(sizes, "region")
        if not by_size:  # similar sets are in the same size class or in neighbouring ones
            by_size = True
            level = F.floor(F.log(F.size("members")) / (np.log(100 / percent) + 1e-9))
            sets = (large.withColumn("level", F.explode(F.array(level, level + 1)))
                    .select("id", "members", F.xxhash64("region", "level").alias("region"), "tied"))
            continue
        # about as many loose rows of each region as it needs pivots, by a hash of their ids
        chance = F.pmod(F.xxhash64("id", "region", "loose"), F.lit(1 << 40)) / (1 << 40)
        centres = (large.filter((F.col("tied") == 0) & (chance < 4 * pivots / F.col("loose"))).groupBy("region", "rows")
                   .agg(F.slice(F.collect_list(F.struct("id", "members")), 1, pivots).alias("centres")))
        # a region's rows are placed in parts, so that each part gets the pivots once
        parts = F.ceil(F.col("rows") / PLACED)
        centres = (centres.select(F.col("region").alias("home"), F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))
                                  .alias("home_part"), "centres").select("home", "home_part", F.inline("centres")))
        large = large.select(*columns, "rows", "loose", "tied", F.pmod(F.xxhash64("id"), parts).alias("part"))
        kinds = {name: kind for name, kind in large.dtypes if name != "part"}
        result = ", ".join(f"{name} {kind}" for name, kind in kinds.items())
        cut = (large.groupBy("region", "part").cogroup(centres.groupBy("home", "home_part"))
               .applyInPandas(placed, f"{result}, homes array<int>, near int, pivots array<{kinds['id']}>").checkpoint())
        found = (cut.select(F.col("id").alias("v"), F.posexplode("pivots").alias("k", "u"), "near")
                 .filter("u != v and shiftright(near, k) % 2 = 1").select("u", "v"))
        links = found if links is None else links.unionByName(found)
        groups = cut.groupBy("region", "tied", "near").agg(F.count(F.lit(1)).alias("rows"),
                                                           F.sum(F.size("homes")).alias("entered"))
        hubs = groups.groupBy("region").agg(F.sum("entered").alias("entered"), F.collect_list(
            F.struct("tied", "near", "rows")).alias("groups")).select("region", "entered", joined("groups").alias("x"))
        cut = (cut.join(hubs.select("region", "entered", "x.*").checkpoint(), "region")
               .withColumn("tied", F.when((F.col("tied") == 1) | (F.col("near").bitwiseAND(F.col("hub")) != 0), 1)
                           .otherwise(0)))
        step = (F.when(F.col("still_loose") <= limit / 2, "compare loose")
                .when(F.col("pivots").isNotNull() & (F.col("entered") < F.col("rows") * pivots / 3), "split")
                .when(F.col("still_loose") < 0.8 * F.col("loose"), "tie more").otherwise("compare all"))
        cut = cut.withColumn("step", step).checkpoint()

        parts = F.ceil(2 * (F.col("rows") - F.col("still_loose")) / limit).cast("int")
        part = F.when(F.col("tied") == 1, F.array(F.pmod(F.xxhash64("id"), parts.cast("long")).cast("int"))) \
            .otherwise(F.sequence(F.lit(0), parts - 1))
        few = (cut.filter("step = 'compare loose' and still_loose > 0").withColumn("part", F.explode(part))
               .select("id", "members", F.xxhash64("region", "part").alias("region")))
        blocks = F.ceil(2 * F.col("rows") / (0.8 * limit)).cast("int")
        own = F.pmod(F.xxhash64("id"), blocks.cast("long")).cast("int")
        pairs = (cut.filter("step = 'compare all'").withColumn("own", own)
                 .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
                 .select("id", "members", F.xxhash64("region", F.least("own", "other"), F.greatest("own", "other"))
                         .alias("region")))
        done = done.unionByName(few).unionByName(pairs)
        split = (cut.filter("step = 'split'").withColumn("home", F.explode("homes"))
                 .select("id", "members", F.xxhash64("region", "home").alias("region"), "tied"))
        sets = split.unionByName(cut.filter("step = 'tie more'").select(*columns, "tied"))


def _local_roots(keys: np.ndarray, owner: np.ndarray, rows: int) -> np.ndarray:
    """For each of some rows, the first row that it reaches over common keys."""
    root = np.arange(rows)
    while True:
        least = np.full(int(keys.max()) + 1 if len(keys) else 0, rows)
        np.minimum.at(least, keys, root[owner])
        lower = root.copy()
        np.minimum.at(lower, owner, least[keys])
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower


def _node(name: str, kind: str) -> Column:
    """A number for an id. If two ids have the same, more sets are compared."""
    return F.col(name).cast("long") if kind in ("tinyint", "smallint", "int", "bigint") else F.xxhash64(name)


def _marked(texts: DataFrame, families: DataFrame) -> DataFrame:
    """Texts whose node is in a family, and few others: every task gets a bitmap of 4 MB at
    most, so that texts without a family are not shuffled."""
    bit = F.pmod(F.xxhash64("node"), F.lit(1 << 25))
    place = F.bitmap_bit_position(bit)
    marks = families.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(place).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (texts.join(F.broadcast(marks), F.bitmap_bucket_number(bit) == F.col("bucket"))
            .filter(F.getbit(byte, (place % 8).cast("int")) == 1).drop("bucket", "bits"))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5,
                      percent: int = 80, region_size: int = 250) -> DataFrame:
    """One row per row of ``docs``: id_col, n_shingles (size of its set) and component_id,
    the smallest id reachable over pairs with at least ``percent`` % similarity."""
    kind = dict(docs.dtypes)[id_col]

    @F.pandas_udf("size bigint, first bigint, second bigint")
    def measured(texts: pd.Series) -> pd.DataFrame:
        sets = [shingles(text, n) for text in texts]
        sums = np.array([[_mixed(x, salt).sum(dtype=np.uint64) for salt in (20, 21)] for x in sets], np.uint64)
        sums = _longs(sums.reshape(len(sets), 2))
        return pd.DataFrame({"size": [len(x) for x in sets], "first": sums[:, 0], "second": sums[:, 1]})

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Packed keys and nodes with each key once in a slice of rows: rows of a slice that share
        a key are connected here, and have a key of their own in common instead."""
        for rows in (b.iloc[at:at + SLICE] for b in batches for at in range(0, len(b), SLICE)):
            nodes = rows["node"].to_numpy(np.int64)
            found = [slice_keys(x, percent) if len(x := shingles(text, n)) else x for text in rows["text"]]
            owner = np.repeat(np.arange(len(found)), [len(x) for x in found])
            keys, place = np.unique(np.concatenate([*found, np.zeros(0, np.uint64)]), return_inverse=True)
            root = _local_roots(place, owner, len(found))
            first = np.zeros(len(keys), np.int64)
            first[place] = root[owner]
            moved = np.flatnonzero(root != np.arange(len(root)))
            # any key of the root is one that only this group has in the slice
            own = np.zeros(len(found), np.uint64)
            own[first] = keys
            yield _dealt(np.concatenate([keys, own[root[moved]]]), np.concatenate([nodes[first], nodes[moved]]),
                         buckets)

    @F.pandas_udf("array<bigint>")
    def members(texts: pd.Series) -> pd.Series:
        return pd.Series([np.sort(_longs(shingles(t, n))) for t in texts], dtype=object)

    def connect(table: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values("id", ignore_index=True)
        ids = table["id"].to_numpy()
        root = ids[forest(similar(list(table["members"]), percent))]
        return pd.DataFrame({"u": root, "v": ids})[root != ids]

    same = ["size", "first", "second"]
    texts = (docs.select(F.col(id_col).alias("id"), _node(id_col, kind).alias("node"), F.col(text_col).alias("text"))
             .filter("id is not null"))
    all_rows = docs.select(F.col(id_col).alias("id"), measured(text_col).alias("m")).select("id", "m.*").checkpoint()
    classes = all_rows.filter("size > 0").groupBy(*same).agg(F.min("id").alias("id"))
    buckets = 1 + (all_rows.agg(F.sum("size")).first()[0] or 0) // BUCKET
    near = (texts.select("node", "text").mapInPandas(keyed, "bucket long, first long, width int, keys binary, nodes binary")
            .groupBy("bucket").applyInPandas(_meeting, "u long, v long").distinct())
    families = components(near).select("node", F.col("root").alias("region"))
    firsts = classes.select("id").distinct().withColumn("node", _node("id", kind))
    families = families.join(firsts, "node").checkpoint()
    families = families.join(families.groupBy("region").agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1"), "region")
    families = written(families.select("id", "node", "region", "rows"))
    sets = (_marked(texts, families).join(families.drop("node"), "id").dropDuplicates(["id", "text"])
            .select("id", members("text").alias("members"), F.xxhash64("region").alias("region"), "rows"))
    regions, links = _regions(sets.filter(F.col("rows") > region_size).drop("rows"), percent, region_size)
    regions = regions.unionByName(sets.filter(F.col("rows") <= region_size).drop("rows"))
    compared = regions.groupBy("region").applyInPandas(connect, f"u {kind}, v {kind}")
    links = (compared if links is None else compared.unionByName(links)).distinct()
    roots = components(links).withColumnRenamed("node", "id")
    classes = classes.join(roots, "id", "left").select(*same, F.coalesce("root", "id").alias("component_id"))
    return (all_rows.join(classes, same, "left")
            .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
                    F.coalesce("component_id", "id").alias("component_id")))
