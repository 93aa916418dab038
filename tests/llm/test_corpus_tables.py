"""Packing, filter audit and lexical search against plain versions on small made-up texts."""

import math
import os
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from tokenizers import Tokenizer

from coinflux.llm import filter_audit, lexical_search, packing

SCHEMA = "doc_id bigint, text string, source string, length int, id string"


def table(spark, texts, ids=None):
    rows = [(k, t, [None, "", "a", "b"][n % 4], 1, "x") for n, (k, t) in enumerate(zip(ids or range(len(texts)), texts))]
    return spark.createDataFrame(rows, SCHEMA)


def made_up_texts():
    draw = np.random.default_rng(5)
    words = ["the", "Of", "MIT", "é", "naïve", "x1", "#", "$5", " ", "\x1c", "Ünd", "ZZ"] + [f"w{k}" for k in range(300)]
    texts = [" ".join(draw.choice(words, size=int(draw.integers(1, 700)))) for _ in range(60)]
    return texts + [None, "", " \n\x0b", "A", "same text", "same text", "same text", texts[0], texts[3], "<|endoftext|> a",
                    "é" * 3000, "word " * 30_000, " " * 200_000]


# --- packing ------------------------------------------------------------------------------

@pytest.mark.parametrize("copies", [1, 3])
def test_packing_is_an_exact_round_trip_with_little_padding(spark, copies):
    texts = made_up_texts() * copies
    docs = table(spark, texts).repartition(5)
    found = packing.pack(docs, "doc_id", "text").collect()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in found:
        assert len(r.ids) == 4 * r.length > 0
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for key, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        own = sorted(by_doc[key], key=lambda r: r.start)
        assert np.frombuffer(b"".join(r.ids for r in own), dtype="<u4").tolist() == ids
        assert [r.start for r in own] == np.cumsum([0, *[r.length for r in own]])[:-1].tolist()
        assert {r.doc_tokens for r in own} == {len(ids)}
    padding = 0
    for own in by_sequence.values():
        own.sort(key=lambda r: r.offset)
        lengths = [r.length for r in own]
        assert [r.offset for r in own] == np.cumsum([0, *lengths])[:-1].tolist()
        assert sum(lengths) <= 1024
        padding += 1024 - sum(lengths)
    assert padding <= 1024 + 0.02 * sum(r.length for r in found)
    assert sorted(by_sequence) == list(range(len(by_sequence)))


def test_pieces_have_few_lengths():
    for tokens in range(1, 5000):
        lengths = packing.cut(tokens)
        assert sum(lengths) == tokens and min(lengths) >= min(tokens, packing.SMALLEST)
        assert all(x < 2 * packing.SMALLEST or x in (64, 128, 256, 512, 1024) for x in lengths)


def test_packing_takes_null_and_repeated_ids_and_empty_tables(spark):
    docs = table(spark, ["a", "a b", None], [None, 7, 7])
    rows = packing.pack(docs, "doc_id", "text").collect()
    assert Counter(r.doc_id for r in rows) == {None: 1, 7: 2}
    assert sorted(r.offset for r in rows) != [0, 0, 0] and len({r.sequence_id for r in rows}) == 1
    assert packing.pack(docs.limit(0), "doc_id", "text").count() == 0


# --- filter audit -------------------------------------------------------------------------

def plain_failures(texts):
    out = {}
    for key, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        out[key] = {name for name, fails in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text)),
            "E": any((t or "") == text for t in texts[:key])}.items() if fails}
    return out


def test_filter_audit_equals_applying_every_order(spark):
    texts = made_up_texts()
    docs, fails = table(spark, texts), plain_failures(texts)
    labels = [(k, [0, 1, None][k % 3], [1, 0][k % 2], 3) for k in range(0, len(texts), 2)] + [(2, 1, 1, 3), (999, 1, 1, 3)]
    good = {k for k, q, *_ in labels if q == 1}
    toxic = {k for k, _, t, _ in labels if t == 1}
    marks = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int, part int")
    failing = filter_audit.failing_ids(docs, "doc_id", "text")
    assert {r.id for r in failing["E"].collect()} == {k for k, f in fails.items() if "E" in f}
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in
             filter_audit.audit(docs, "doc_id", "source", failing, marks).collect()}
    expected, shapley = {}, Counter()
    for part in ("", "a", "b"):
        ids = {k for k in fails if ([None, "", "a", "b"][k % 4] or "") == part}
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, name in enumerate(order, 1):
                bad = {k for k in ids if name in fails[k]}
                gone = left & bad
                left -= gone
                shapley[part, name] += len(gone)
                expected[part, "".join(order), step] = [
                    len(left), len(gone), len(bad - gone), sum(fails[k] == {name} for k in ids), len(gone & good), len(gone & toxic)]
    assert found == {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in expected.items()}


def test_filter_audit_of_an_empty_table_and_rows_without_id(spark):
    docs, marks = table(spark, ["a", "a"], [None, 3]), spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    rows = filter_audit.audit(docs, "doc_id", "source", filter_audit.failing_ids(docs, "doc_id", "text"), marks).collect()
    assert len(rows) == 600 and {r.kept + r.removed for r in rows if r.step == 1} == {2}
    none = docs.limit(0)
    assert filter_audit.audit(none, "doc_id", "source", filter_audit.failing_ids(none, "doc_id", "text"), marks).count() == 0


# --- lexical search -----------------------------------------------------------------------

def plain_terms(text):
    lower = (text or "").translate({k: k + 32 for k in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def plain_search(queries, texts, ids, k):
    docs = [Counter(plain_terms(t)) for t in texts]
    sizes = [sum(d.values()) for d in docs]
    n, length = sum(s > 0 for s in sizes), sum(sizes)
    df = Counter(t for d in docs for t in d)
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) for t in df}
    out = []
    for item, terms in queries.items():
        scores = [(-sum(weight[t] * (10 ** 9 * d[t] // (1000 * d[t] + 8 * (10 + 90 * s * n // length)))
                        for t in terms if t in d), key) for d, s, key in zip(docs, sizes, ids) if key is not None]
        out += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(s for s in scores if s[0] < 0)[:k], 1)]
    return out


def test_search_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "FIRST", 0)
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 60)  # several blocks of queries
    texts = made_up_texts() + ["rare Naïve w1"] * 15 + ["w5 " * 400]
    ids = [None if k == 4 else k // 2 * 2 if k < 10 else k for k in range(len(texts))]
    items = [(1, "Rare naïve"), (2, None), (3, "w1 w2 w3, W4-w5"), (4, "absentword"), (5, "the the of"), (5, "mit"),
             (None, "w7 w8"), (7, " ".join(f"w{k}" for k in range(80))), (1, "Rare naïve")]
    queries = defaultdict(set)
    for item, text in items:
        queries[item] |= set(plain_terms(text))
    rows = lexical_search.index(table(spark, texts, ids).repartition(3), "doc_id", "text")
    wanted = spark.createDataFrame([(*x, 1) for x in items], "item_id bigint, text string, rank int")
    found = [tuple(r) for r in lexical_search.search(wanted, "item_id", "text", rows, k=4).collect()]
    assert sorted(found, key=repr) == sorted(plain_search(queries, texts, ids, 4), key=repr)
    assert lexical_search.search(wanted.limit(0), "item_id", "text", rows).count() == 0
    assert lexical_search.search(wanted, "item_id", "text", rows.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]


def test_bounds_are_never_below_scores():
    draw = np.random.default_rng(8)
    docs = [Counter(f"w{k}" for k in draw.zipf(1.3, size=int(draw.integers(1, 900))) % 5000) for _ in range(80)]
    docs.append(Counter({"w1": 70_000, "w2": 255}))
    queries = lexical_search.Queries([{f"w{k}": int(k) % 97 for k in draw.integers(0, 5000, 40)} for _ in range(20)] +
                                     [{"w1": 5, "w2": 7}], len(docs), sum(map(Counter.total, docs)))
    sketches = [lexical_search.sketch([t.encode() for t in d], list(d.values())) for d in docs]
    bounds = queries.bounds(np.array([d.total() for d in docs]), sketches)
    scores = np.array([[queries.score(q, d.total(), d) for q in range(21)] for d in docs])
    assert (bounds >= scores).all() and (bounds == scores).mean() > 0.5
