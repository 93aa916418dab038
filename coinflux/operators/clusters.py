"""Clusters of hits touching in space and time: connected components of a link graph.

Two hits are linked when their pixels differ by at most one in each direction and their
times by at most the tolerance. The run is cut into balanced ranges of time, each with the
hits shortly before it, and every range is clustered on its own in one task. Only the
clusters that reach into the next range are then connected with the alternating large-star /
small-star algorithm (Kiveris et al., "Connected Components in MapReduce and Beyond",
2014), which converges in O(log n) rounds of joins and aggregates. Each round's edges are
checkpointed to the shared checkpoint folder so lineage stays short and a lost executor
only repeats the current round.

A hit is ordered by (t_ns, ix, iy, time_sec, time_nanosec); a cluster's representative is its
first member in that order.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinflux.config import DEFAULTS, checkpoint_root
from coinflux.operators.ranges import cut_points, in_reach
from coinflux.sources.sinks import written


NODE = ["t_ns", "ix", "iy", "time_sec", "time_nanosec"]


def _roots(u: np.ndarray, v: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` rows the first row that it reaches over the links (u, v)."""
    root = np.arange(n)
    while True:
        low, new = np.minimum(root[u], root[v]), root.copy()
        np.minimum.at(new, root[u], low)
        np.minimum.at(new, root[v], low)
        while (new[new] != new).any():
            new = new[new]
        if (new == root).all():
            return root
        root = new


def _touching(t: np.ndarray, x: np.ndarray, y: np.ndarray, tolerance_ns: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (u, v) that connect the hits touching in space and time, at most nine per hit.

    Forming every touching pair would be quadratic in a busy pixel. Instead each hit is linked
    to the next one of its pixel, and to the nearest before and after it in half of the
    neighbouring pixels. Any other touching neighbour lies, in time, between the hit and one of
    those two, hence in the same run of its pixel.
    """
    pixels, pixel = np.unique((x << 32) + y, return_inverse=True)
    times, at = np.unique(t, return_inverse=True)
    order = np.argsort(pixel * len(times) + at, kind="stable")
    places = (pixel * len(times) + at)[order]
    u, v = [], []

    def link(a: np.ndarray, b: np.ndarray, dx: int, dy: int) -> None:
        gap = (np.maximum(t[a], t[b]) - np.minimum(t[a], t[b])).view(np.uint64)
        near = (x[b] - x[a] == dx) & (y[b] - y[a] == dy) & (gap <= np.uint64(tolerance_ns))
        u.append(a[near])
        v.append(b[near])

    link(order[:-1], order[1:], 0, 0)
    rows = np.arange(len(t))
    for dx, dy in ((0, 1), (1, -1), (1, 0), (1, 1)):
        other = np.searchsorted(pixels, ((x + dx) << 32) + y + dy)
        after = np.searchsorted(places, other * len(times) + at)
        for k in (after - 1, after):
            link(rows, order[np.clip(k, 0, len(t) - 1)], dx, dy)
    return np.concatenate(u), np.concatenate(v)


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    m = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return (both.filter(F.col("v") > F.col("u")).join(m, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .filter(F.col("u") != F.col("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    # orient every edge from the larger node to the smaller one
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    m = down.groupBy("u").agg(F.min("v").alias("m"))
    j = down.join(m, "u")
    moved = j.select(F.col("v").alias("u"), F.col("m").alias("v")).filter(F.col("u") != F.col("v"))
    own = m.select("u", F.col("m").alias("v"))
    return moved.unionByName(own).distinct()


def components(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """(node, root) for every node with at least one edge; root is the smallest node of
    its component."""
    checkpoint_root(edges.sparkSession)
    cur = edges.select("u", "v").checkpoint()
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(cur)).checkpoint()
        changed = (nxt.join(cur, ["u", "v"], "left_anti").limit(1).count()
                   + cur.join(nxt, ["u", "v"], "left_anti").limit(1).count())
        cur = nxt
        if changed == 0:
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    # at convergence every edge points from a node to its component root (a star)
    return cur.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        cur.select(F.col("v").alias("node"), F.col("v").alias("root"))).distinct()


def hit_clusters(hit_keys: DataFrame, tolerance_ns: int = DEFAULTS.upper_ns,
                 ranges: int | None = None) -> DataFrame:
    """One row per hit key with its cluster's representative (cluster_t_ns, cluster_ix,
    cluster_iy: the member smallest in time, then pixel) and the cluster size; an unlinked
    hit is its own cluster of size 1."""
    def clustered(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(NODE, ignore_index=True)
        t, x, y = (rows[c].to_numpy(np.int64) for c in ("t_ns", "ix", "iy"))
        root = _roots(*_touching(t, x, y, tolerance_ns), len(rows))
        count = lambda flag: np.bincount(root, rows[flag], len(rows))[root].astype(np.int64)
        first = rows[NODE].iloc[root].reset_index(drop=True).add_prefix("cluster_")
        return pd.concat([rows, first], axis=1).assign(size=count("_own"), open=count("_shared") > 0)

    keys = written(hit_keys.select(*NODE))
    n = ranges or int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    near = in_reach(keys, "t_ns", cut_points(keys, F.col("t_ns"), n), 0, tolerance_ns)
    first = ", ".join(f"cluster_{name} {kind}" for name, kind in keys.dtypes)
    kinds = ", ".join(f"{name} {kind}" for name, kind in near.dtypes)
    found = written(near.groupBy("_c").applyInPandas(clustered, f"{kinds}, {first}, size long, open boolean"))

    # clusters that reach into another range: few, joined by the hits that both ranges hold
    root = F.struct(*[F.col(f"cluster_{c}").alias(c) for c in NODE])
    reaching = found.filter("open").withColumn("root", root)
    edges = reaching.filter("_shared").select(F.struct(*NODE).alias("u"), F.col("root").alias("v")).filter("u != v")
    parts = (reaching.select("_c", "root", "size").distinct()
             .join(components(edges).select(F.col("node").alias("root"), F.col("root").alias("top")), "root", "left")
             .withColumn("top", F.coalesce("top", "root")))
    tops = parts.select("root", "top").distinct().join(parts.groupBy("top").agg(F.sum("size").alias("total")), "top")
    columns = ["ix", "iy", "time_sec", "time_nanosec", "cluster_t_ns", "cluster_ix", "cluster_iy", "size"]
    whole = reaching.filter("_own").select("root", *columns[:4]).join(tops, "root").select(
        *columns[:4], *[F.col(f"top.{c}").alias(f"cluster_{c}") for c in NODE[:3]], F.col("total").alias("size"))
    return found.filter("_own and not open").select(columns).unionByName(whole)
