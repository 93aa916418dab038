import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from coinflux.llm import (boosting, licences, line_dedup, lm_score, mixing, packing, personal_data, quality,
                          queries, sentencepiece_codec)

#: Made-up texts with odd cases: none, empty, only separators, very long words.
ODD = [None, "", "  \n\t ", "a", "MIT License", "▁▁ x  y▁", "é" * 3000, "ab" * 5000, "\x00\x01 ok\r\n"]


def documents(spark, texts, **extra):
    rows = [(k, t, "en" if k % 2 else None, "s", 7) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, score int")


def test_tokens_equal_the_library(spark):
    path = sentencepiece_codec.default_model()
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = ODD + ["Hello  world, 12 ² ³. x", "日本語 text 😀", "<s> <unk> <0x0A>", " leading", "a\n\nb"]
    ids = sentencepiece_codec.encode(F.col("text"), path)
    rows = documents(spark, texts).select("doc_id", ids.alias("ids"), sentencepiece_codec.round_trip(F.col("text"), path).alias(
        "both")).withColumn("back", sentencepiece_codec.decode(F.col("ids"), path)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = library.encode(texts[row.doc_id] or "")
        assert row.ids == expected
        assert row.back == library.decode(expected)
        assert row.both == (expected, row.back)


def test_digests_of_many_texts_equal_the_library(spark, tmp_path):
    library = sentencepiece.SentencePieceProcessor(model_file=sentencepiece_codec.default_model())
    texts = [*ODD, *[f"text {k}, number {k * k}" for k in range(700)]]
    documents(spark, texts).coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    for row in queries.token_ids(spark, str(tmp_path)).collect():
        ids = library.encode(texts[row.doc_id] or "")
        assert tuple(row)[1:] == (len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids)))


def test_licence_phrases_words_and_suppression():
    text = "The MIT\n license; GNU Lesser General Public License, version 2.1. mit-license x"
    n_words, found = licences.scan(text)
    assert n_words == len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower()))
    assert [(f[0], f[2]) for f in found if f[5]] == [("mit", 1), ("gpl", 5), ("mit", 11)]
    labels = {f[0] for f in found if not f[5]}
    assert "lgpl-2.1" in labels and not labels & {"lgpl", "gpl"}
    assert licences.scan(None) == licences.scan("") == (0, [])


@pytest.mark.parametrize("text, label", [
    ("Licensed under the Apache License, Version 2.0.", "apache-2.0"),
    ("SPDX-License-Identifier: GPL-3.0-or-later", "gpl-3.0"),
    ("Licensed under CC BY-NC 4.0.", "cc-by-nc-4.0"), ("All rights reserved.", "all-rights-reserved"),
    ("released into the public domain", "public-domain"), ("see opensource.org/licenses/BSD-3-Clause", "bsd-3-clause")])
def test_licence_forms(text, label):
    assert label in {f[0] for f in licences.scan(text)[1]}


def test_every_licence_is_found_by_its_identifier():
    for label, *_ in licences._table(licences.LICENCES):
        assert label in {f[0] for f in licences.scan(f"SPDX-License-Identifier: {label}")[1]}, label


@pytest.mark.parametrize("text, label", [
    ("Creative Commons Attribution-ShareAlike", "cc-by-sa"), ("Creative Commons Attribution-NonCommercial", "cc-by-nc"),
    ("Creative Commons Attribution-NoDerivatives", "cc-by-nd"), ("Creative Commons Attribution 4.0", "cc-by-4.0"),
    ("Creative Commons Zero", "cc0-1.0"), ("Expat License", "mit"), ("NCSA Open Source License", "ncsa"), ("0BSD", "0bsd")])
def test_licences_are_found_by_their_usual_names(text, label):
    assert [f[0] for f in licences.scan(f"under {text}.")[1] if not f[5]] == [label]


def spellings(pattern):
    """All texts that a pattern of plain words, groups, sets and optional parts matches."""
    group = re.search(r"\(\?:([^()]*)\)(\??)|\[(\w+)\](\??)|([\w ])(\?)", pattern)
    if not group:
        return set(pattern.split("|"))
    inner = group[1].split("|") if group[1] is not None else list(group[3] or group[5])
    if group[2] or group[4] or group[6]:
        inner = [*inner, ""]
    return {x for part in inner for x in spellings(pattern[:group.start()] + part + pattern[group.end():])}


def test_every_spelling_of_a_licence_is_found():
    for label, _, pattern in licences._table(licences.LICENCES) + licences._table(licences.NOTICES):
        for text in spellings(re.sub(r"V\??(?=[0-9(])|V(?=\))", "", pattern)):
            n_words, found = licences.scan(text)
            assert any(f[2] == 0 and f[3] == n_words - 1 and not f[5] for f in found), (label, text)


def strict_spans(text):
    """The strict forms by plain patterns over the whole text."""
    email = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
    out = [(0, *m.span()) for m in re.finditer(email, text)]
    for m in re.finditer(r"[0-9]+(?:\.[0-9]+){3}", text):
        if all(int(part) <= 255 for part in m.group().split(".")):
            out.append((1, *m.span()))
    for m in re.finditer(r"[0-9](?:[ -]?[0-9])+", text):
        digits = [int(d) for d in re.sub(r"\D", "", m.group())][::-1]
        if 13 <= len(digits) <= 19 and sum(d if k % 2 == 0 else (2 * d - 9 * (d > 4))
                                            for k, d in enumerate(digits)) % 10 == 0:
            out.append((2, *m.span()))
    for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text):
        if 9 <= len(re.sub(r"\D", "", m.group())) <= 15:
            out.append((3, *m.span()))
    return sorted(out)


def test_personal_data_equals_plain_patterns():
    draw = np.random.default_rng(1)
    letters = np.array(list("ab1234.@-+() 59%\n"))
    texts = ["".join(draw.choice(letters, 80)) for _ in range(3000)]
    texts += ["a@b.c@d.e", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111", "+1 (377) 555-0271", "0300.1.1.1"]
    for text in texts:
        assert strict_spans(text) == [c[:3] for c in personal_data.candidates(text) if c[3]]
    assert personal_data.candidates("1" * 50_000 + "@" * 50_000) == []


def test_personal_data_model_and_redaction(spark):
    # made-up personal data for the test
    texts = ODD + [f"call me at +1 (377) 555-02{k:02d} or mail x{k}@mail.example.com ok" for k in range(60)]
    docs = documents(spark, texts)
    model = personal_data.fit(docs)
    rows = (docs.select("doc_id", "text", personal_data.spans(F.col("text"), model).alias("spans"))
            .withColumn("clean", personal_data.redact(F.col("text"), F.col("spans"))).collect())
    for row in rows:
        assert [s.kind for s in row.spans if s.certain] == (["email", "phone"] if row.doc_id >= len(ODD) else [])
    assert next(r.clean for r in rows if r.doc_id == len(ODD)) == "call me at <phone> or mail <email> ok"
    assert personal_data.fit(docs.limit(0)).threshold == np.inf


def test_loose_personal_data_is_found_and_look_alikes_are_not(spark):
    # made-up personal data for the test
    texts = [f"{('call me at', 'my number:', 'ring')[k % 3]} +1 (377) 555-{k:04d} or mail x{k}@mail.example.com ok"
             for k in range(300)]
    texts += [f"call me at (377) 555-{k:04d} tonight" for k in range(300)]
    model = personal_data.fit(documents(spark, texts))
    found = lambda text: [(x[0], text[x[1]:x[2]]) for x in personal_data.find_spans(text, model)]
    assert found("(377) 555-0271") == found("call (377) 555-0271 tonight") == [("phone", "(377) 555-0271")]
    assert found("ring 0049 377 555 0271 or so") == [("phone", "0049 377 555 0271")]
    assert found("mail jo.doe [at] mail.example.com ok") == [("email", "jo.doe [at] mail.example.com")]
    assert found("your order no. 377-555-0271 has left") == found("see version 377.555.0271") == []


def test_personal_data_is_learnt_from_every_document(spark):
    # made-up phone numbers for the test, in a third of many documents: those whose ids have the largest hashes
    number = F.format_string("call me at +1 (377) 555-%04d tonight", F.col("id") % 10_000)
    docs = spark.range(45_000).select(F.col("id").alias("doc_id"), F.when(F.xxhash64("id") > 3 * 10 ** 18, number).otherwise("none").alias("text"))
    model = personal_data.fit(docs)
    assert [x[0] for x in personal_data.find_spans("call me at (377) 555-0271 tonight", model)] == ["phone"]


def test_boosted_trees_of_a_table(spark):
    draw = np.random.default_rng(0)
    x = draw.integers(0, 9, (3000, 3)).astype(float)
    y = ((x[:, 0] > 4) ^ (x[:, 1] > 6)).astype(float)
    rows = spark.createDataFrame([(a.tolist(), float(b), 1.0) for a, b in zip(x, y)], "x array<double>, y double, w double")
    forest = boosting.fit_table(rows, "x", "y", "w", trees=20, depth=3)
    assert ((forest.predict(x) > 0.5) == y).mean() > 0.99
    one = boosting.fit_table(rows.filter("y = 1"), "x", "y", "w")
    assert (one.predict(x) > 0.99).all()
    assert boosting.fit_table(rows.limit(0), "x", "y", "w").predict(x)[0] == 0.5


def test_boosted_trees_learn_and_handle_single_class():
    draw = np.random.default_rng(0)
    x = draw.normal(size=(3000, 5))
    y = ((x[:, 0] > 0) ^ (x[:, 1] > 0.3)).astype(int)
    forest = boosting.fit(x[:2000], y[:2000])
    assert ((forest.predict(x[2000:]) > 0.5) == y[2000:]).mean() > 0.9
    one = boosting.fit(x, np.ones(3000))
    assert (one.predict(x) > 0.99).all()
    assert boosting.fit(np.zeros((0, 5)), np.zeros(0)).predict(x)[0] == 0.5


def test_quality_on_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    forest = quality.fit(docs, labels.filter(~held))
    rows = (docs.join(labels.filter(held), "doc_id")
            .select("quality", quality.score(F.col("text"), forest).alias("score")).toPandas())
    good, bad = rows.score[rows.quality == 1].to_numpy(), rows.score[rows.quality == 0].to_numpy()
    assert (good[:, None] > bad).mean() > 0.95
    scored = documents(spark, ODD).select(quality.score(F.col("text"), forest).alias("s")).collect()
    assert len(scored) == len(ODD) and all(0 <= r.s <= 1 for r in scored)


def test_boilerplate_lines_go_and_copies_stay(spark):
    menu = "Home | About"
    pages = [(k, "a.org", f"{menu}\nown text number {k} with some more words in it\n  {menu} ") for k in range(30)]
    pages += [(100 + k, "a.org", "one page\ncopied whole") for k in range(30)]
    pages += [(200, None, menu), (201, "a.org", None), (202, "b.org", menu), (203, "a.org", ""), (0, *pages[0][1:])]
    table = spark.createDataFrame(pages, "id bigint, host string, text string").withColumn("_n", F.lit(1))
    rows = line_dedup.drop_boilerplate(table, "id", "host").collect()
    assert len(rows) == len(pages)
    by_id = {r.id: r.text for r in rows}
    assert by_id[3] == "own text number 3 with some more words in it"
    assert by_id[100] == "one page\ncopied whole" and by_id[200] == by_id[202] == menu
    assert by_id[201] is None and by_id[203] == ""
    assert line_dedup.drop_boilerplate(table.limit(0), "id", "host").count() == 0


def test_boilerplate_goes_from_small_hosts_and_short_pages(spark):
    menu = "Home | About | Contact | Imprint"
    pages = [(k, "small.org", f"{menu}\npage {k}") for k in range(5)]
    pages += [(10, "small.org", menu), (11, "small.org", "seen\ntwice"), (12, "small.org", "seen\nonce")]
    pages += [(20 + k, "small.org", "a page\ncopied whole") for k in range(4)]
    table = spark.createDataFrame(pages, "id bigint, host string, text string")
    found = {r.id: r.text for r in line_dedup.drop_boilerplate(table, "id", "host").collect()}
    assert found == {k: f"page {k}" if k < 5 else "" if k == 10 else text for k, _, text in pages}


def test_page_text_and_host(spark):
    row = spark.createDataFrame([("HTTPS://u@WWW.A.org:80/x", "<p>One <b>two</b></p><script>var a='<p>'</script> x<!-- no -->")],
                                "url string, html string").select(
        line_dedup.host(F.col("url")).alias("host"), line_dedup.page_text(F.col("html")).alias("text")).first()
    assert row.host == "www.a.org" and row.text == "One\ntwo\nx"


def test_mixing_meets_its_targets(spark):
    rows = [(k, f"{'der die das und' if k % 4 == 0 else 'the of and to'} w{k % 7}", "de" if k % 4 == 0 else "en")
            for k in range(400)] + [(1000, None, None), (1001, "", "en")]
    docs = spark.createDataFrame(rows, "id bigint, text string, lang string")
    domains = mixing.fit_domains(docs, "id", "text", "lang")
    members = mixing.posteriors(docs, domains).checkpoint()
    targets = {"de": 1500.0, "en": 500.0}
    rate = mixing.fit_rates(members, domains, targets)
    totals = mixing.expected_totals(members, rate, 2)
    assert totals == pytest.approx([1500, 500], rel=2e-3)
    assert members.select(F.min(rate)).first()[0] >= 0
    drawn = members.select(F.sum(mixing.copies(rate, "id") * F.col("tokens"))).first()[0]
    assert drawn == pytest.approx(2000, rel=0.15)
    none = mixing.fit_domains(docs.limit(0), "id", "text", "lang")
    assert mixing.posteriors(docs, none).count() == len(rows)


def test_mixing_knows_domains_that_a_sample_would_miss(spark):
    docs = spark.range(20_000).select("id", F.expr("if(id % 5000 = 77, 'is', if(id % 3 = 0, 'de', 'en'))").alias("lang"))
    docs = docs.withColumn("text", F.expr("decode(lang, 'is', 'og er hann', 'de', 'der die das', 'the of and')"))
    domains = mixing.fit_domains(docs, "id", "text", "lang", training_rows=200)
    assert domains.names == ["de", "en", "is"]
    members = mixing.posteriors(docs, domains).checkpoint()
    row = members.filter("lang = 'is'").select(F.min(F.col("domain_p")[2])).first()
    assert row[0] > 0.5
    assert set(mixing.smoothed_targets(members, domains)) == {"de", "en", "is"}


@pytest.mark.parametrize("frequent", [0.0, 0.01, 2.0])
def test_language_model_difference(spark, frequent):
    target, other = ["red green blue red green blue"] * 30, ["one two three four one two"] * 60
    texts = target + other + ODD
    docs = documents(spark, texts)
    docs = docs.unionByName(docs.filter("doc_id = 3"))
    counts = lm_score.pair_counts(docs, "text", F.col("doc_id") < 30, os.environ["TOKENIZER_DIR"])
    counts = counts.agg(F.sum("target"), F.sum("background")).first()
    assert counts[1] > counts[0] == 186
    rows = lm_score.differences(docs, F.col("doc_id") < 30, frequent=frequent).collect()
    assert len(rows) == len(texts) + 1
    score = {r.doc_id: r.score for r in rows}
    assert score[0] < 0 < score[40] and score[90] == score[91] == 0.0
    assert {r.n_tokens for r in rows if r.doc_id < 90} == {6}


def test_language_model_equals_plain_counting(spark):
    texts = [" ".join(f"w{k * 7 + j}" for j in range(50)) for k in range(300)] + ["w1 w2 w1 w2", "w1 w2 w1 w2", "zyx"]
    target = lambda k: k < 100 or k == 300
    encode = packing.tokenizer(os.environ["TOKENIZER_DIR"])
    ids = [[-1, *map(int, encode(t))] for t in texts]
    own = [Counter(zip(x, x[1:])) for x in ids]
    models = [sum((x for k, x in enumerate(own) if target(k)), Counter()), sum(own, Counter())]
    scales = 1.0, models[0].total() / models[1].total()
    size = len({b for _, b in models[1]})

    def loss(doc, m):
        counts = Counter(models[m])
        if m or target(doc):
            counts.subtract(own[doc])
        alone, before = Counter(), Counter()
        for (a, b), n in counts.items():
            alone[b] += n * scales[m]
            before[a] += n * scales[m]
        p = [(counts[a, b] * scales[m] + 50 * (alone[b] + 0.5) / (alone.total() + 0.5 * size)) / (before[a] + 50)
             for a, b in zip(ids[doc], ids[doc][1:])]
        return -np.log(p).mean()

    chosen = (F.col("doc_id") < 100) | (F.col("doc_id") == 300)
    for frequent in (0.0, 1e-3, 2.0):
        found = {r.doc_id: r for r in lm_score.differences(documents(spark, texts), chosen, frequent=frequent).collect()}
        assert len(found) == len(texts)
        for doc in (0, 99, 100, 299, 300, 301, 302):
            assert found[doc].n_tokens == len(ids[doc]) - 1
            assert found[doc].target_loss == pytest.approx(loss(doc, 0), rel=1e-9)
            assert found[doc].background_loss == pytest.approx(loss(doc, 1), rel=1e-9)


def test_language_model_without_documents_or_target(spark):
    docs = documents(spark, ["a b", None, ""])
    assert lm_score.differences(docs.limit(0), F.lit(True)).collect() == []
    assert {r.score for r in lm_score.differences(docs, F.lit(None).cast("boolean")).collect()} == {0.0}
