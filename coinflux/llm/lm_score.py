"""Cross-entropy difference of two token-pair models that share one vocabulary.

A target model (texts one wants more of) and a background model (the whole corpus) give
every pair of tokens a smoothed probability. A document's score is the mean over its tokens
of the target loss minus the background loss: the lower, the closer to the target.

The models are matched: the background's counts, which cover every document, are scaled to
the size of the target, so the same smoothing weighs equally on both. No document is judged
by its own text: its counts are taken out of both models before it is scored. Other copies
of it stay in.

The shared vocabulary is that of a public tokenizer, so no word is unknown, and counts of
single tokens fit in every task. Counts of pairs are a table that grows with the corpus. Of
them only the frequent ones, whose number is bounded, are sent to all tasks; a document's
other pairs are joined to the table. Null and empty texts have no tokens and score 0.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinflux.llm.packing import tokenizer
from coinflux.llm.tables import written

#: A pair with at least this share of all pairs is frequent.
FREQUENT = 1e-6
#: Texts handled at once, and pairs that a task holds before it hands on their sums.
SLICE, CHUNK = 256, 2_000_000
#: Bits of a token's number. Numbers are ids plus 1; 0 stands before every text.
BITS = 21


def _pairs(texts: pd.Series, encode: Callable[[str], np.ndarray]) -> tuple[np.ndarray, ...]:
    """Number of tokens of each text, and (row, pair, times) of the texts' distinct pairs in
    order; a pair is its first token's number and its second's, in one integer."""
    ids = [np.append(0, encode(t).astype(np.int64) + 1) if t else np.zeros(1, np.int64) for t in texts]
    lengths = np.array([len(x) - 1 for x in ids], dtype=np.int64)
    first, second = (np.concatenate([x[part] for x in ids]) for part in (slice(None, -1), slice(1, None)))
    row = np.repeat(np.arange(len(ids)), lengths)
    keys, times = np.unique(row << 2 * BITS | first << BITS | second, return_counts=True)
    return lengths, keys >> 2 * BITS, keys & (1 << 2 * BITS) - 1, times


def _total(groups: np.ndarray, times: np.ndarray) -> np.ndarray:
    """For each entry, the sum of ``times`` over the entries of its group."""
    _, place = np.unique(groups, return_inverse=True)
    return np.bincount(place, times)[place]


def pair_counts(docs: DataFrame, text_col: str, target: Column, folder: str) -> DataFrame:
    """(pair, target, background): how often each pair of tokens stands in the documents for
    which ``target`` is true, and in all."""

    def summed(parts: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
        pair, wanted, times = (np.concatenate(x) for x in zip(*parts))
        pairs, place = np.unique(pair, return_inverse=True)
        count = lambda weights: np.bincount(place, weights, len(pairs)).astype(np.int64)
        return pd.DataFrame({"pair": pairs, "target": count(wanted), "background": count(times)})

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, parts, size = tokenizer(folder), [], 0
        for rows in (b.iloc[at:at + SLICE] for b in batches for at in range(0, len(b), SLICE)):
            _, row, pair, times = _pairs(rows["text"], encode)
            parts.append((pair, times * rows["chosen"].to_numpy(np.int64)[row], times))
            size += len(pair)
            if size >= CHUNK:
                yield summed(parts)
                parts, size = [], 0
        if parts:
            yield summed(parts)

    rows = docs.select(F.col(text_col).alias("text"), F.coalesce(target, F.lit(False)).alias("chosen"))
    return (rows.mapInPandas(counted, "pair bigint, target bigint, background bigint")
            .groupBy("pair").agg(F.sum("target").alias("target"), F.sum("background").alias("background")))


class Models(NamedTuple):
    """What every task knows of the (target, background) models, in rows of two counts."""
    totals: np.ndarray  # all tokens
    alone: np.ndarray  # each token by its number
    before: np.ndarray  # each token as the first of a pair
    pairs: np.ndarray  # the frequent pairs, sorted
    often: np.ndarray  # their counts

    def scale(self) -> np.ndarray:
        """Factors that bring both models to the size of the target."""
        return np.array([1.0, self.totals[0] / max(self.totals[1], 1)])


def known_models(counts: DataFrame, frequent: float = FREQUENT) -> Models:
    """Counts of single tokens, at most the vocabulary, and of at most 1 / ``frequent`` pairs."""
    sums = [F.sum(name).alias(name) for name in ("target", "background")]
    totals = np.array([x or 0 for x in counts.agg(*sums).first()], dtype=np.int64)

    def tokens(number: Column) -> np.ndarray:
        table = counts.groupBy(number.alias("token")).agg(*sums).toPandas()
        out = np.zeros((1 << BITS, 2), np.int64)
        out[table["token"].to_numpy(np.int64)] = table[["target", "background"]]
        return out

    alone, before = tokens(F.col("pair") % (1 << BITS)), tokens(F.shiftright("pair", BITS))
    used = int(np.flatnonzero(alone.any(axis=1) | before.any(axis=1)).max(initial=0)) + 1
    often = counts.filter(F.col("background") >= frequent * float(totals[1])).toPandas().sort_values("pair")
    return Models(totals, alone[:used], before[:used], often["pair"].to_numpy(np.int64),
                  often[["target", "background"]].to_numpy(np.int64))


def differences(docs: DataFrame, target: Column, id_col: str = "doc_id", text_col: str = "text",
                folder: str | None = None, frequent: float = FREQUENT, prior: float = 50.0) -> DataFrame:
    """id_col, n_tokens, target_loss, background_loss (means per token) and score of each
    document; the target model is that of the documents for which ``target`` is true.

    A pair's probability given its first token is smoothed with that of its second token
    alone, which counts as ``prior`` pairs. ``folder`` holds the tokenizer's files; by default
    it is the one that TOKENIZER_DIR names.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    counts = written(pair_counts(docs, text_col, target, folder))
    models = known_models(counts, frequent)
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def measured(texts: pd.Series, keys: pd.Series, chosen: pd.Series, encode: Callable) -> pd.DataFrame:
        m = shared.value
        scale, size = m.scale(), np.count_nonzero(m.alone[:, 1])
        lengths, row, pair, times = _pairs(texts, encode)
        first, second = pair >> BITS, pair & (1 << BITS) - 1
        # how much of a text's own counts each model holds
        held = np.stack([chosen.to_numpy(np.int64), np.ones(len(texts), np.int64)], axis=1)[row]
        without = lambda known, own: scale * (known - held * own[:, None])
        alone = ((without(m.alone[second], _total(row << BITS | second, times)) + 0.5)
                 / (without(m.totals, lengths[row]) + 0.5 * size))
        loss = np.log(without(m.before[first], _total(row << BITS | first, times)) + prior)
        at = np.searchsorted(m.pairs, pair)
        here = at < len(m.pairs)
        here[here] = m.pairs[at[here]] == pair[here]
        own = held[here] * times[here, None]
        loss[here] -= np.log(scale * (m.often[at[here]] - own) + prior * alone[here])
        sums = [np.bincount(row, times * loss[:, k], len(texts)) for k in (0, 1)]
        ends = np.searchsorted(row[~here], np.arange(1, len(texts)))
        # the first entry stands for the document itself and counts no pair
        rare = lambda heads, values: [np.append(x, y) for x, y in zip(heads, np.split(values[~here], ends))]
        none = np.zeros(len(texts))
        return pd.DataFrame({
            "tokens": lengths, "target": sums[0], "background": sums[1],
            "pairs": rare(-1 - (keys.to_numpy(np.int64) & (1 << 62) - 1), pair), "times": rare(none.astype(int), times),
            "target_prior": rare(none, prior * alone[:, 0]), "background_prior": rare(none, prior * alone[:, 1])})

    @F.pandas_udf("tokens bigint, target double, background double, pairs array<bigint>, times array<bigint>, "
                  "target_prior array<double>, background_prior array<double>")
    def described(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        encode = tokenizer(folder)
        for columns in batches:
            for at in range(0, len(columns[0]), SLICE):
                yield measured(*[x.iloc[at:at + SLICE] for x in columns], encode)

    text, chosen = F.col(text_col), F.coalesce(target, F.lit(False))
    same = [id_col, "_text", "_chosen"]
    rows = (docs.select(F.col(id_col), F.xxhash64(text).alias("_text"), chosen.alias("_chosen"),
                        described(text, F.xxhash64(id_col, text), chosen).alias("x"))
            .select(*same, "x.tokens", "x.target", "x.background", F.posexplode(F.arrays_zip(
                "x.pairs", "x.times", "x.target_prior", "x.background_prior")).alias("at", "y")))
    head = lambda name: F.when(F.col("at") == 0, F.col(name)).otherwise(0).alias(name)
    rows = rows.select(*same, head("tokens"), head("target"), head("background"), F.col("y.pairs").alias("pair"),
                       "y.times", "y.target_prior", "y.background_prior")
    rare = (counts.filter(F.col("background") < frequent * float(models.totals[1]))
            .select("pair", F.col("target").alias("in_target"), F.col("background").alias("in_all")))
    held = {"target": F.col("in_target") - F.when(F.col("_chosen"), F.col("times")).otherwise(0),
            "background": (F.col("in_all") - F.col("times")) * F.lit(float(models.scale()[1]))}
    loss = lambda m: F.coalesce(F.col("times") * F.log(held[m] + F.col(f"{m}_prior")), F.lit(0.0))
    total = lambda m: F.sum(F.col(m) - loss(m)).alias(m)
    sums = rows.join(rare, "pair", "left").groupBy(*same).agg(
        F.count_if(F.col("times") == 0).alias("copies"), F.sum("tokens").alias("tokens"),
        total("target"), total("background"))
    mean = lambda m: F.coalesce(F.try_divide(m, "tokens"), F.lit(0.0)).alias(f"{m}_loss")
    return (sums.select(id_col, (F.col("tokens") / F.col("copies")).cast("long").alias("n_tokens"),
                        mean("target"), mean("background"),
                        F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))).alias("_copy"))
            .withColumn("score", F.col("target_loss") - F.col("background_loss")).drop("_copy"))
