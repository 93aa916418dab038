"""Packing tokenized documents into training sequences, by length classes.

Every document is cut into pieces whose lengths are few: full sequences, halves, quarters
and so on, and one last piece shorter than twice ``SMALLEST``. Pieces of one length form a
class, and a sequence holds ``capacity div length`` pieces of one class. So a piece's place
follows from its number within its class alone: workers number their own pieces, and a
small table of counts tells each worker where to begin. The pieces that fill no whole
sequence, fewer than one sequence a class, are put together by first fit.

A null text counts as empty; an empty document is its end token. Every input row is a
document, whether its id is null, repeated or neither.
"""

from __future__ import annotations

import base64
import os
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from coinflux.llm.tables import written

#: Tokens of a sequence, and the least length at which a document is cut.
CAPACITY, SMALLEST = 1024, 32
#: The vocabulary's split pattern and its special token.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
#: Texts handled at once.
SLICE = 256


def tokenizer(folder: str) -> Callable[[str], np.ndarray]:
    """Token ids of a text by the vocabulary ``byte_bpe_50k`` in ``folder``.

    tiktoken gives the same ids as tokenizers in a third of the time, but its patterns fail on
    runs of very many spaces; tokenizers takes those texts.
    """
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(text): int(rank) for text, rank in map(bytes.split, f)}
    fast = tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)
    slow = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))

    def ids(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(slow.encode(text, add_special_tokens=False).ids, dtype=np.uint32)

    return ids


def cut(tokens: int, capacity: int = CAPACITY, smallest: int = SMALLEST) -> list[int]:
    """Lengths of a document's pieces: full sequences, then halves of halves, then the rest.
    None is below ``smallest`` unless the document is."""
    rest = tokens % smallest
    last = smallest + rest if rest and tokens > smallest else rest
    lengths, left, size = [], tokens - last, capacity
    while left:
        lengths += [size] * (left // size)
        left, size = left % size, size // 2
    return [*lengths, last] if last else lengths


def layout(totals: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, ...]]:
    """Where the pieces of each length go: (length, first, last, per sequence, sequence,
    offset) for runs of piece numbers. ``totals`` has one count for each length."""
    runs, sequence = [], 0
    for length, count in sorted(totals.items(), reverse=True):
        each = capacity // length
        if count >= each:
            runs.append((length, 0, count // each * each - 1, each, sequence, 0))
            sequence += count // each
    free: list[int] = []  # tokens left in the sequences for the remaining pieces
    for length, count in sorted(totals.items(), reverse=True):
        each = capacity // length
        number, left = count // each * each, count % each
        for k in range(len(free) + 1):
            if not left:
                break
            if k == len(free):
                free.append(capacity)
            if here := min(left, free[k] // length):
                runs.append((length, number, number + here - 1, each, sequence + k, capacity - free[k]))
                free[k] -= here * length
                number, left = number + here, left - here
    return runs


def pieces(docs: DataFrame, doc_id: str, text: str, folder: str, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of all documents: ``start`` and ``length`` in tokens, the token ids as
    little-endian 32-bit integers, and each piece's number among those of its worker and
    length. Every document ends with the token 0."""

    def cut_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, worker, numbers = tokenizer(folder), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            for at in range(0, len(batch), SLICE):
                rows = []
                for key, content in batch.iloc[at:at + SLICE].itertuples(index=False, name=None):
                    ids = np.append(encode(content or ""), 0).astype("<u4")
                    start = 0
                    for length in cut(len(ids), capacity):
                        rows.append((key, start, length, ids[start:start + length].tobytes(), len(ids),
                                     worker, numbers[length]))
                        start, numbers[length] = start + length, numbers[length] + 1
                yield pd.DataFrame(rows, columns=columns).astype({"id": batch.dtypes.iloc[0]})

    columns = ["id", "start", "length", "ids", "doc_tokens", "worker", "number"]
    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).mapInPandas(
        cut_all, f"id {kind}, start long, length long, ids binary, doc_tokens long, worker long, number long")


def pack(docs: DataFrame, doc_id: str, text: str, folder: str | None = None,
         capacity: int = CAPACITY) -> DataFrame:
    """Training sequences of at most ``capacity`` tokens (a power of two from 64 on).

    One row for each piece of a document: ``doc_id``, ``start`` (tokens of its document before
    it), ``length``, ``ids``, ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence.
    ``folder`` holds the tokenizer's files; by default it is the one that TOKENIZER_DIR names.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    rows = written(pieces(docs, doc_id, text, folder, capacity))
    counts = written(rows.groupBy("length", "worker").agg(F.count(F.lit(1)).alias("count")))
    earlier = Window.partitionBy("length").orderBy("worker").rowsBetween(Window.unboundedPreceding, -1)
    begins = counts.select("length", "worker", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("begin"))
    # one count for each length of a piece: at most twice SMALLEST and the powers of two
    totals = {r.length: r.total for r in counts.groupBy("length").agg(F.sum("count").alias("total")).collect()}
    runs = docs.sparkSession.createDataFrame(
        layout(totals, capacity), "length long, first long, last long, each long, sequence long, shift long")
    place = F.col("begin") + F.col("number")
    nth = F.col("place") - F.col("first")
    return (rows.join(begins, ["length", "worker"]).withColumn("place", place)
            .join(F.broadcast(runs), ["length"]).filter(F.col("place").between(F.col("first"), F.col("last")))
            .select(F.col("id").alias(doc_id), "start", "length", "ids", "doc_tokens",
                    (F.col("sequence") + F.call_function("div", nth, F.col("each"))).alias("sequence_id"),
                    (F.col("shift") + nth % F.col("each") * F.col("length")).alias("offset")))
