"""How document filters interact: what each removes in every order they can be applied in.

Each filter has a relation of the ids that fail it. A document's fate depends on nothing
else, so documents of one part with the same labels that fail the same filters are counted
as one group, and the failing relations are rewritten to groups. For every set of earlier
filters and every next filter, an anti join then leaves the survivors and a semi join finds
what the next filter removes; an order of filters only picks its steps among these.
"""

from __future__ import annotations

from itertools import combinations, permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinflux.llm.tables import written

#: Maximal runs of characters that are not ASCII white space.
SEPARATORS = r"[\x20\x09-\x0D]+"


def text_filters(text: Column) -> dict[str, Column]:
    """Conditions under which a text fails: A: under 200 words; B: under half of its words are
    different; C: over 2 % capitals A-Z; D: signs of markup or code."""
    words = F.filter(F.split(text, SEPARATORS), lambda w: w != "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {"A": F.size(words) < 200,
            "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            "C": 100 * capitals.cast("long") > 2 * F.length(text).cast("long"),
            "D": text.rlike("[#$%&*|]")}


def failing_ids(docs: DataFrame, doc_id: str, text: str) -> dict[str, DataFrame]:
    """One stored table of failing ids for each filter: the four of :func:`text_filters`, and
    E: the same text as a document with a smaller id. A null text counts as empty."""
    content = F.coalesce(F.col(text), F.lit(""))
    facts = written(docs.filter(F.col(doc_id).isNotNull()).select(
        F.col(doc_id).alias("id"), content.alias("text")).select(
        "id", F.sha2("text", 256).alias("digest"), *[c.alias(k) for k, c in text_filters(F.col("text")).items()]))
    first = facts.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    copies = facts.join(first, "digest").filter("id > first")
    return {k: written(x.select("id").distinct()) for k, x in
            {**{k: facts.filter(k) for k in "ABCD"}, "E": copies}.items()}


def audit(docs: DataFrame, doc_id: str, part: str, failing: dict[str, DataFrame], labels: DataFrame) -> DataFrame:
    """One row for each part, order of the filters and step.

    ``failing`` has a table of ``id`` for each filter, named by one letter; ``labels`` has
    ``doc_id``, ``quality`` and ``toxic`` (of repeated rows the largest values count). A null
    part counts as the empty string. Rows of ``docs`` with a repeated id count each, rows
    without an id fail nothing. Columns: ``part``, ``filter_order``, ``step``; of the part's documents ``kept`` after
    the step, ``removed`` by it, ``redundant`` (fail it, but went earlier), ``unique_fails`` (fail
    it alone), ``good_lost`` and ``toxic_lost`` among the removed; ``shapley``, what the filter
    removes summed over all orders.
    """
    names = sorted(failing)
    marks = None
    for name in names:
        rows = failing[name].select("id", F.lit(name).alias("filter"))
        marks = rows if marks is None else marks.unionByName(rows)
    fails = marks.groupBy("id").agg(F.array_sort(F.collect_set("filter")).alias("fails"))
    marked = labels.groupBy(F.col("doc_id").alias("id")).agg(
        (F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    groups = (docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(part), F.lit("")).alias("part"))
              .join(fails, "id", "left").join(marked, "id", "left")
              .groupBy("part", F.coalesce("fails", F.array().cast("array<string>")).alias("fails"),
                       F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"))
              .agg(F.count(F.lit(1)).alias("n")))
    groups = written(groups)
    key = ["part", "fails", "good", "toxic"]
    failed = groups.select(*key, F.explode("fails").alias("filter"))

    # every set of earlier filters with every filter that can follow it
    sets = [("".join(s), name) for name in names for k in range(len(names))
            for s in combinations([x for x in names if x != name], k)]
    steps = F.explode(F.array(*[F.struct(F.lit(s).alias("before"), F.lit(n).alias("filter")) for s, n in sets]))
    all_steps = groups.select(*key, "n", steps.alias("s")).select(*key, "n", "s.before", "s.filter")
    gone = failed.withColumnRenamed("filter", "earlier")
    same = [F.col(f"a.{c}") == F.col(f"g.{c}") for c in key]
    left = all_steps.alias("a").join(gone.alias("g"), [*same, F.col("a.before").contains(F.col("g.earlier"))], "left_anti")
    removed = left.join(failed, [*key, "filter"], "left_semi")

    count = lambda c, name: F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(name)
    n, others = F.col("n"), len(names) - 1
    survivors = left.groupBy("part", "before", "filter").agg(count(n, "alive"))
    losses = removed.groupBy("part", "before", "filter").agg(
        count(n, "removed"), count(F.when(F.col("good"), n), "good_lost"), count(F.when(F.col("toxic"), n), "toxic_lost"))
    size = F.length("before")
    orders = F.element_at(F.array(*[F.lit(factorial(k) * factorial(others - k)) for k in range(others + 1)]), size + 1)
    totals = losses.groupBy("part", "filter").agg(
        count(F.when(size == 0, F.col("removed")), "failing"),
        count(F.when(size == others, F.col("removed")), "unique_fails"), count(F.col("removed") * orders, "shapley"))
    every = groups.select("part").distinct().select("part", steps.alias("s")).select("part", "s.before", "s.filter")
    zero = ["alive", "removed", "good_lost", "toxic_lost", "failing", "unique_fails", "shapley"]
    found = (every.join(survivors, ["part", "before", "filter"], "left").join(losses, ["part", "before", "filter"], "left")
             .join(totals, ["part", "filter"], "left").fillna(0, zero))

    rows = [("".join(sorted(order[:k])), order[k], "".join(order), k + 1)
            for order in permutations(names) for k in range(len(names))]
    plan = docs.sparkSession.createDataFrame(rows, "before string, filter string, filter_order string, step int")
    return found.join(F.broadcast(plan), ["before", "filter"]).select(
        "part", "filter_order", "step", (F.col("alive") - F.col("removed")).alias("kept"), "removed",
        (F.col("failing") - F.col("removed")).alias("redundant"), "unique_fails", "good_lost", "toxic_lost", "shapley")
