"""SentencePiece BPE encoding and decoding with a merge-type prefix table.

For every prefix of a text, the last token of the prefix's encoding is unique. It is found
by looking at the vocabulary pieces that end at that position (one automaton pass) and
taking the one that may follow the last token of the shorter prefix before it: two tokens
are compatible when merging their joined text gives the same two tokens again. Walking
back from the end of the table yields the ids. The work is linear in the text, however
long its words are.

Null and empty texts have no ids and decode to an empty text.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"
NORMAL, UNKNOWN, BYTE = 1, 2, 6
#: Runs of letters and runs of other characters, each with the space marks before it.
WORDS = re.compile(f"{SPACE}*(?:[^\\W\\d_²³¹¼-¾]+|(?:[\\W\\d_²³¹¼-¾](?<!{SPACE}))+)|{SPACE}+").findall
#: Bytes that a Python worker keeps of encoded words, the longest word that is kept, and the
#: overhead of an entry; pairs of tokens that it remembers as compatible or not.
CACHE_BYTES, CACHE_CHARS, ENTRY_BYTES, CACHE_PAIRS = 48_000_000, 40, 200, 250_000
#: Texts whose ids are returned at once.
SLICE = 256


class Words(dict):
    """Ids of words as 32-bit integers, encoded when first asked for. Cleared when full."""

    def __init__(self, encode: Callable[[str], list[int]]):
        super().__init__()
        self.encode, self.bytes = encode, 0

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.encode(word), dtype=np.int32).tobytes()
        if len(word) <= CACHE_CHARS:
            self.bytes += len(word) + len(ids) + ENTRY_BYTES
            if self.bytes > CACHE_BYTES:
                self.clear()
                self.bytes = 0
            self[word] = ids
        return ids


class Codec:
    """Encoder and decoder of one BPE model without text normalisation rules.

    ``pieces`` are (text, score, type) in id order, as the model file lists them.
    """

    def __init__(self, pieces: list[tuple[str, float, int]]):
        self.ids = {text: k for k, (text, _, kind) in enumerate(pieces) if kind == NORMAL}
        self.scores = {text: score for text, score, kind in pieces if kind == NORMAL}
        self.unknown = next((k for k, x in enumerate(pieces) if x[2] == UNKNOWN), 0)
        self.byte_ids = [k for k, x in enumerate(pieces) if x[2] == BYTE]
        self.byte_values = {k: int(pieces[k][0][3:5], 16) for k in self.byte_ids}
        self.texts = [text.replace(SPACE, " ") if kind == NORMAL else
                      " ⁇ " if kind == UNKNOWN else "" for text, _, kind in pieces]
        self.automaton = ahocorasick.Automaton()
        for text in self.ids:
            self.automaton.add_word(text, text)
        self.automaton.make_automaton()
        # No token crosses a boundary that no piece crosses, so what lies between such
        # boundaries (words, runs of other characters) is encoded on its own.
        self.words = WORDS if all(len(WORDS(text)) == 1 for text in self.ids) else lambda x: [x]
        self.pairs: dict[tuple[str, str], bool] = {}
        self.cache = Words(self.encode_word)

    def merged(self, text: str) -> list[str]:
        """Tokens of a short text by repeated merging of the best-scored neighbours."""
        parts = list(text)
        while True:
            found = [(-self.scores[pair], k) for k in range(len(parts) - 1)
                     if (pair := parts[k] + parts[k + 1]) in self.scores]
            if not found:
                return parts
            k = min(found)[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]

    def compatible(self, left: str, right: str) -> bool:
        """Whether right can follow left in an encoding; left is empty at the start."""
        key = (left, right)
        known = self.pairs.get(key)
        if known is None:
            if len(self.pairs) >= CACHE_PAIRS:
                self.pairs.clear()
            known = self.pairs[key] = self.merged(left + right) == ([left, right] if left else [right])
        return known

    def encode_word(self, word: str) -> list[int]:
        last: list[str] = list(word)  # a character outside the vocabulary is its own token
        done = -1
        for end, piece in self.automaton.iter(word):
            start = end - len(piece) + 1
            if end != done and self.compatible(last[start - 1] if start else "", piece):
                last[end], done = piece, end
        tokens, end = [], len(word)
        while end > 0:
            tokens.append(last[end - 1])
            end -= len(tokens[-1])
        out: list[int] = []
        for token in reversed(tokens):
            if token in self.ids:
                out.append(self.ids[token])
            elif self.byte_ids:
                out.extend(self.byte_ids[b] for b in token.encode("utf-8", "replace"))
            else:
                out.append(self.unknown)
        return out

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids as 32-bit integers."""
        words = self.words(SPACE + text.replace(" ", SPACE)) if text else []
        return np.frombuffer(b"".join(map(self.cache.__getitem__, words)), dtype=np.int32)

    def decode(self, ids: list[int]) -> str:
        texts, values = self.texts, self.byte_values
        if values.keys().isdisjoint(ids):
            text = "".join([texts[k] for k in ids])
        else:
            parts, run = [], bytearray()
            for k in ids:
                if k in values:
                    run.append(values[k])
                    continue
                if run:
                    parts.append(run.decode("utf-8", "replace"))
                    run = bytearray()
                parts.append(texts[k])
            text = "".join(parts) + run.decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


_CODECS: dict[str, Codec] = {}


def codec(model: bytes) -> Codec:
    """The codec of a model file's content, built once in each Python process."""
    key = hashlib.sha256(model).hexdigest()
    if key not in _CODECS:
        parsed = sentencepiece_model_pb2.ModelProto.FromString(model)
        if parsed.trainer_spec.model_type != 2 or parsed.normalizer_spec.precompiled_charsmap:
            raise ValueError("only BPE models without a normalisation table are supported")
        _CODECS[key] = Codec([(p.piece, p.score, p.type) for p in parsed.pieces])
    return _CODECS[key]


def _read(path: str | None) -> bytes:
    with open(path or default_model(), "rb") as f:
        return f.read()


def encode(text: Column, model_path: str | None = None) -> Column:
    """array<int> of token ids, without begin or end ids. The model file (by default
    ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR) is read once, where the query is
    built, and travels with the tasks."""
    model = _read(model_path)

    @F.pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = codec(model)
        for texts in batches:
            for at in range(0, len(texts), SLICE):
                yield pd.Series([own.encode(t) for t in texts.iloc[at:at + SLICE]], dtype=object)

    return ids(text)


def round_trip(text: Column, model_path: str | None = None) -> Column:
    """struct<ids: array<int>, text: string>: the token ids, and the text decoded from them, in
    one pass through Python."""
    model = _read(model_path)

    @F.pandas_udf("ids array<int>, text string")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = codec(model)
        for texts in batches:
            for at in range(0, len(texts), SLICE):
                ids = [own.encode(t) for t in texts.iloc[at:at + SLICE]]
                yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "text": [own.decode(x.tolist()) for x in ids]})

    return both(text)


def decode(ids: Column, model_path: str | None = None) -> Column:
    """The text of an array of token ids; the space that encoding puts first is removed."""
    model = _read(model_path)

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = codec(model)
        for arrays in batches:
            yield pd.Series(["" if a is None else own.decode(a.tolist()) for a in arrays],
                            dtype=object)

    return texts(ids)
