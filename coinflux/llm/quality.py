"""Quality classifier: histogram gradient-boosted trees over document statistics.

A document is described by statistics of its whole text (character classes, word lengths,
repetition of words, word pairs and lines). Trees are fitted on a bounded sample of
labelled documents and score every document in vectorised batches. Null and empty texts
have all-zero statistics and get a score like any other.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinflux.llm import boosting
from coinflux.llm.sampling import sample_rows

#: Labelled documents used for fitting, at most.
TRAINING_ROWS = 20_000

CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" ",
           b"\n", b".,;:?'-", b"!", b"|\t", b"#$%&*+=<>@\\^_`~/", b"()[]{}\"", bytes(range(128, 256))]
CLASS_OF = np.zeros((256, len(CLASSES)))
for _k, _chars in enumerate(CLASSES):
    CLASS_OF[list(_chars), _k] = 1.0
WIDTH = len(CLASSES) + 12


def statistics(text: str | None) -> np.ndarray:
    """The statistics of one whole text; WIDTH numbers."""
    out = np.zeros(WIDTH)
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    if not words:
        return out
    n, size = len(words), len(raw)
    out[:len(CLASSES)] = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ CLASS_OF / size
    lengths = np.fromiter(map(len, words), np.int64, n)
    counts = Counter(words)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    marks = sum(line.rstrip()[-1:] in b".!?:\"" for line in lines)
    out[len(CLASSES):] = (
        np.log1p(size), np.log1p(n), lengths.mean(), lengths.std(), (lengths <= 3).mean(),
        (lengths > 20).mean(), len(counts) / n, max(counts.values()) / n,
        sum(map(eq, words, words[1:])) / n, len(set(zip(words, words[1:]))) / n,
        len(set(lines)) / len(lines), marks / len(lines))
    return out


def _matrix(texts: pd.Series) -> np.ndarray:
    return np.array([statistics(t) for t in texts]).reshape(len(texts), WIDTH)


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "quality", training_rows: int = TRAINING_ROWS) -> boosting.Forest:
    """Fit on documents whose id has a 0/1 label, at most ``training_rows`` ids. A document
    with several labels counts once, with the larger one; null labels are left out."""
    known = (labels.filter(F.col(label_col).isin(0, 1)).groupBy(id_col)
             .agg(F.max(label_col).cast("int").alias("_label")))
    chosen = known.join(F.broadcast(sample_rows(known, id_col, training_rows)), id_col)

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series(list(_matrix(texts)), dtype=object)

    rows = (docs.select(id_col, text_col).join(F.broadcast(chosen), id_col)
            .dropDuplicates([id_col]).select(measured(text_col).alias("x"), "_label", id_col).toPandas()
            .sort_values(id_col))  # fits the same trees whatever order the rows come in
    x = np.array(rows["x"].tolist()).reshape(len(rows), WIDTH)
    return boosting.fit(x, rows["_label"].to_numpy())


def score(text: Column, forest: boosting.Forest) -> Column:
    """Probability that a text is of good quality."""

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(forest.predict(_matrix(texts)))

    return scores(text)
