import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from coinflux.llm import embedding_dedup, jaccard_join, nearest_vectors


def lowest(ids, linked):
    """Smallest id reachable from each id over the linked pairs."""
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            least = min(root[a], root[b])
            changed |= root[a] != least or root[b] != least
            root[a] = root[b] = least
    return root


def word_sets(texts, n):
    out = {}
    for k, text in texts.items():
        words = (text or "").lower().split()
        out[k] = ({tuple(words[i:i + n]) for i in range(len(words) - n + 1)} or {tuple(words)}) if words else set()
    return out


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80)])
def test_similar_documents_equal_brute_force(spark, n, percent):
    draw = np.random.default_rng(5)
    texts = {0: None, 1: "", 2: "One", 3: "one ", 4: "a b", 5: " \t"}
    for family in range(12):
        words = draw.integers(0, 5000, draw.integers(5, 120)).astype(str)
        for _ in range(60 if family == 0 else 6):
            own = words.copy()
            at = draw.integers(0, len(own), draw.integers(0, 4))
            own[at] = draw.integers(0, 5000, len(at)).astype(str)
            texts[len(texts)] = " ".join(own)
    rows = [(k, t, 1, 2) for k, t in texts.items()] + [(7, texts[7], 1, 2)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, size int, component_id int")
    found = jaccard_join.similar_documents(docs, n=n, percent=percent, region_size=20).collect()
    assert len(found) == len(rows)
    sets = word_sets(texts, n)
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
              and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    root = lowest(texts, linked)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {k: (len(sets[k]), root[k]) for k in texts}
    assert jaccard_join.similar_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("percent", [50, 80, 90])
def test_similar_sets_share_a_slice_key(percent):
    draw = np.random.default_rng(percent)
    for _ in range(300):
        a = np.unique(draw.integers(0, 2 ** 63, int(2 ** draw.uniform(2, 10)), dtype=np.uint64))
        most = len(a) * (100 - percent) // 100
        gone = int(draw.integers(0, most + 1))
        fresh = draw.integers(0, 2 ** 63, int(draw.integers(0, most - gone + 1)), dtype=np.uint64)
        b = np.unique(np.concatenate([draw.permutation(a)[gone:], fresh]))
        shared = len(np.intersect1d(a, b))
        both = len(a) + len(b) - shared
        if both > shared and 100 * shared >= percent * both:
            keys = [jaccard_join.slice_keys(x, percent) for x in (a, b)]
            assert len(np.intersect1d(*keys))


def test_common_members_do_not_connect_unlike_sets():
    draw = np.random.default_rng(3)
    common = draw.integers(0, 2 ** 63, 8, dtype=np.uint64)
    sets = [np.append(common, draw.integers(0, 2 ** 63, 300, dtype=np.uint64)) for _ in range(100)]
    keys = np.concatenate([jaccard_join.slice_keys(np.unique(x), 80) for x in sets])
    assert len(keys) - len(np.unique(keys)) < 20


def test_packed_keys_meet_again():
    keys = np.array([7, 2 ** 64 - 1, 5 << 40, 2 ** 64 - 1, 5 << 40, 9 << 50], np.uint64)
    nodes = np.array([-2 ** 63, 2 ** 63 - 1, 3, -4, 2 ** 40, 8])
    rows = pd.concat([jaccard_join._dealt(keys[x], nodes[x], 3) for x in (slice(0, 3), slice(3, 6))])
    links = pd.concat([jaccard_join._meeting(x) for _, x in rows.groupby("bucket")])
    assert sorted(zip(links["u"], links["v"])) == [(-4, 2 ** 63 - 1), (3, 2 ** 40)]


def vectors(spark, draw):
    centres = draw.normal(size=(20, 16))
    x = [(centres[k % 20] + draw.normal(size=16) * 0.12).tolist() for k in range(600)]
    x += [x[0]] * 40 + [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15]
    rows = [(k, v, None if k % 50 == 7 else k % 2, 9) for k, v in enumerate(x)]
    return rows, spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int, score int")


def test_near_duplicate_vectors_equal_brute_force(spark):
    rows, table = vectors(spark, np.random.default_rng(2))
    found = {r.vec_id: r for r in embedding_dedup.near_duplicates(table, threshold=0.98, window=150).collect()}
    good = [r for r in rows if r[0] < 640 and r[2] is not None]
    x = np.array([r[1] for r in good])
    x /= np.linalg.norm(x, axis=1)[:, None]
    label = np.array([r[2] for r in good])
    linked = (x @ x.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    ids = [r[0] for r in good]
    root = lowest([r[0] for r in rows], [(ids[a], ids[b]) for a, b in np.argwhere(linked)])
    links = dict(zip(ids, linked.sum(1)))
    assert {k: r.n_links for k, r in found.items()} == {r[0]: links.get(r[0], 0) for r in rows}
    assert {k: (r.component_id, r.kept) for k, r in found.items()} == {k: (v, v == k) for k, v in root.items()}
    assert embedding_dedup.near_duplicates(table.limit(0)).count() == 0


def test_long_runs_of_alike_vectors_are_compared_in_bounded_parts(spark, monkeypatch):
    sizes, real = [], embedding_dedup._block_pairs

    def measured(full, window):
        pairs = real(full, window)
        sizes.append(pairs.groupBy("pass", "a", "b").count().agg(F.max("count")).first()[0])
        return pairs

    monkeypatch.setattr(embedding_dedup, "_block_pairs", measured)
    draw = np.random.default_rng(6)
    x = draw.normal(size=16) + draw.normal(size=(500, 16)) * 1e-6
    table = spark.createDataFrame([(k, v.tolist(), 1) for k, v in enumerate(x)],
                                  "vec_id bigint, embedding array<double>, label int")
    found = embedding_dedup.near_duplicates(table, window=50).collect()
    assert {(r.n_links, r.component_id) for r in found} == {(499, 0)} and len(found) == 500
    assert sizes[0] <= 100


def test_nearest_vectors_recall_and_order(spark):
    rows, table = vectors(spark, np.random.default_rng(3))
    found = nearest_vectors.search(table.filter("vec_id % 20 = 0"), table, k=20, list_size=40).toPandas()
    ids, x = np.arange(640), np.array([r[1] for r in rows[:640]])
    hits = 0
    for query, own in found.groupby("query_id"):
        own = own.sort_values("rank")
        exact = (x * x[query]).sum(axis=1)
        assert list(own["rank"]) == list(range(1, 21)) and query not in set(own.vec_id)
        assert np.array_equal(own.score, exact[own.vec_id])
        assert list(zip(-own.score, own.vec_id)) == sorted(zip(-own.score, own.vec_id))
        order = [k for k in np.lexsort((ids, -exact)) if k != query][:20]
        hits += len(set(order) & set(own.vec_id))
    assert found.query_id.nunique() == 32
    assert hits / (32 * 20) >= 0.9
    assert nearest_vectors.search(table.limit(0), table.limit(0)).count() == 0


def test_nearest_vectors_recall_does_not_depend_on_the_number_of_lists(spark):
    draw = np.random.default_rng(4)
    x = draw.normal(size=(12_000, 32))
    x /= np.linalg.norm(x, axis=1)[:, None]
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "vec_id bigint, embedding array<double>")
    found = nearest_vectors.search(table.filter("vec_id % 100 = 0"), table, k=20, list_size=40).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        order = np.argsort(-(x @ x[query]))
        hits += len(set(order[order != query][:20]) & set(own.vec_id))
    assert hits / (120 * 20) >= 0.9
