"""Personal data: candidate spans, boosted trees, calibrated thresholds.

Generators propose spans for four kinds of personal data. Spans in a strict form (a
well-formed e-mail address, an IP address with parts up to 255, a card number with a valid
check digit, an international phone number) are certain. The other candidates, which are
looser and may overlap, are judged by boosted trees on their format and their context. The
trees learn from certain spans rewritten in looser forms, and from look-alikes such as order
numbers; whether a loose candidate in a text is personal data is not known, so it is no case. One
is added when its score reaches the threshold that gave the wanted precision on held-out
documents, and no certain or better-scored span overlaps it.

Positions are code points, ends exclusive. Null and empty texts have no spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinflux.llm import boosting
from coinflux.llm.tables import written

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:int,end:int,score:double,certain:boolean>>"
#: Distance of the scores that can be the threshold.
STEP = 1 / 4096

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is tried from its first digit only: a later start would fail alike.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Kind, a quick test for texts that may hold one, and the pattern.
_LOOSE = (
    ("email", re.compile(r"[\[(]at[\])]"), re.compile(r"\b[A-Za-z0-9._-]{1,64} ?[\[(]at[\])] ?[A-Za-z0-9-]{1,63}"
                r"(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]{2,63}){1,4}")),
    ("phone", re.compile("[0-9]{4}"), re.compile(r"(?<![0-9+])\(?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{4}(?![0-9])")),
    ("phone", re.compile("[0-9]{4}"), re.compile(r"(?<![0-9])00[1-9][0-9 ().-]{7,20}[0-9](?![0-9])")),
)
_CUES = (
    re.compile(r"mail|contact|write|adres|courriel|correo", re.I),
    re.compile(r"\bip\b|host|server|addr|login", re.I),
    re.compile(r"card|visa|master|credit|karte|carte|tarjeta|pay", re.I),
    re.compile(r"phone|tel|call|fax|mobil|cell|ruf", re.I),
    re.compile(r"isbn|order|version|invoice|serial|\bno\b|\bid\b|part", re.I),
)
#: What stands before numbers that only look like phone numbers.
_OTHER_NUMBERS = ("order no. ", "version ", "invoice ", "serial ", "ISBN ", "part id: ")


def _emails(text: str) -> Iterator[tuple[int, int, bool]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            end = found.end()
            yield start, end, True
        at = text.find("@", max(at + 1, end))


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def candidates(text: str) -> list[tuple[int, int, int, bool]]:
    """(kind, start, end, certain) of every proposed span, by kind and start."""
    found = [(0, *span) for span in _emails(text)]
    for m in _IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in m.group().split(".")]
        sure = all(len(part) <= 3 and int(part) <= 255 for part in parts)
        found.append((1, *m.span(), sure))
    for m in _CARD.finditer(text):
        digits = re.sub("[ -]", "", m.group())
        if 13 <= len(digits) <= 19:
            found.append((2, *m.span(), _luhn(digits)))
    for m in _PHONE.finditer(text):
        n = sum(c.isdigit() for c in m.group())
        if 7 <= n <= 17:
            found.append((3, *m.span(), 9 <= n <= 15))
    for kind, sign, pattern in _LOOSE:
        if sign.search(text):
            found += [(KINDS.index(kind), *m.span(), False) for m in pattern.finditer(text)]
    return sorted(found)


def unsure(found: list[tuple[int, int, int, bool]]) -> list[tuple[int, int, int]]:
    """Candidates that are not certain and that no certain one overlaps."""
    sure = [x for x in found if x[3]]
    return [x[:3] for x in found if not x[3] and all(x[2] <= y[1] or x[1] >= y[2] for y in sure)]


def features(text: str, kind: int, start: int, end: int) -> list[float]:
    """Format and context of a span. The validity checks are not among them, so that the
    trees judge a span by how it is written and where it stands."""
    span, before, after = text[start:end], text[max(0, start - 40):start], text[end:end + 20]
    digits = [c for c in span if c.isdigit()]
    groups = re.findall("[0-9]+", span)
    shape = [kind == k for k in range(len(KINDS))] + [
        min(len(span), 200), min(len(digits), 60), len(set(digits)), min(len(groups), 40),
        min(max(map(len, groups), default=0), 40), span.count(" "), span.count("."),
        span.count("-"), span.count("("), span.startswith("+"), digits[0] == "0" if digits else 0]
    place = [before[-1:].isalnum(), after[:1].isalnum(), before[-1:] in "\"'=:/_-.#",
             after[:1] in "\"'=:/_-#", sum(c.isdigit() for c in before + after)]
    return [float(x) for x in shape + place + [bool(cue.search(before)) for cue in _CUES]]


def loose_forms(kind: int, span: str) -> list[str]:
    """A certain e-mail address or phone number as people write it less strictly."""
    if KINDS[kind] == "email":
        name, domain = span.split("@", 1)
        return [f"{name} [at] {domain}", f"{name}(at){domain.replace('.', ' (dot) ')}"]
    digits = re.sub("[^0-9]", "", span)
    area, middle, last = digits[:-7][-3:], digits[-7:-4], digits[-4:]
    return [f"({area}) {middle}-{last}", *(sign.join((area, middle, last)) for sign in " .-"),
            f"00{span[1:]}", f"00{re.sub('[ ().-]+', ' ', span[1:])}"]


def cases(text: str) -> list[list[float]]:
    """Features of the training cases of a text, each with 1 for personal data or 0."""
    found, out = candidates(text), []
    for kind, start, end, sure in found:
        if not sure:
            continue
        if KINDS[kind] not in ("email", "phone"):
            out.append(features(text, kind, start, end) + [1.0])
            continue
        before, after = text[max(0, start - 40):start], text[end:end + 20]
        forms = loose_forms(kind, text[start:end])
        for k, form in enumerate(forms):
            out.append(features(before + form + after, kind, len(before), len(before) + len(form)) + [1.0])
            if KINDS[kind] == "phone":  # the same digits after a word that tells of another number
                sign = _OTHER_NUMBERS[(start + k) % len(_OTHER_NUMBERS)]
                out.append(features(sign + form + after, kind, len(sign), len(sign) + len(form)) + [0.0])
                if _CARD.fullmatch(form) and sum(c.isdigit() for c in form) >= 13:  # long, but no card
                    out.append(features(before + form + after, KINDS.index("card"), len(before),
                                        len(before) + len(form)) + [0.0])
    for kind, start, end in unsure(found):
        # failed checks, and numbers that the text itself calls something else
        if KINDS[kind] in ("ip", "card") or _CUES[-1].search(text[max(0, start - 40):start]):
            out.append(features(text, kind, start, end) + [0.0])
    return out


@dataclass(frozen=True)
class Model:
    forest: boosting.Forest
    threshold: float


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", precision: float = 0.99) -> Model:
    """Learn from the cases of every document. Equal cases are one row with a weight. A fifth of
    the documents is held out to set the threshold: the lowest score, in steps of ``STEP``, from
    which on the wanted share of candidates is positive; without one, no candidate is added."""

    @F.pandas_udf("array<array<double>>")
    def described(texts: pd.Series) -> pd.Series:
        return pd.Series([cases(t) for t in texts.fillna("")], dtype=object)

    held = F.pmod(F.xxhash64(id_col), F.lit(5)) == 0
    rows = written(docs.select(held.alias("held"), F.explode(described(text_col)).alias("x"))
                   .groupBy("held", "x").agg(F.count(F.lit(1)).cast("double").alias("weight"))
                   .select("held", F.slice("x", 1, F.size("x") - 1).alias("x"), F.element_at("x", -1).alias("label"), "weight"))
    forest = boosting.fit_table(rows.filter(~F.col("held")), "x", "label", "weight", trees=40, depth=3)

    @F.pandas_udf("long")
    def step(x: pd.Series) -> pd.Series:
        return pd.Series(np.floor(forest.predict(np.stack(x)) / STEP).astype(np.int64) if len(x) else [], dtype="int64")

    steps = (rows.filter("held").groupBy(step("x").alias("step"))
             .agg(F.sum("weight").alias("all"), F.sum(F.col("weight") * F.col("label")).alias("true"))
             .toPandas().sort_values("step", ascending=False))
    good = steps["step"][steps["true"].cumsum() >= precision * steps["all"].cumsum()]
    learnt = len(forest.feature) and len(good)
    return Model(forest, float(good.iloc[-1] * STEP) if learnt else np.inf)


def find_spans(text: str, model: Model) -> list[tuple[str, int, int, float, bool]]:
    found = candidates(text)
    open_ones = unsure(found)
    chosen = [(k, s, e, 1.0, True) for k, s, e, sure in found if sure]
    if open_ones and np.isfinite(model.threshold):
        scores = model.forest.predict(np.array([features(text, *x) for x in open_ones]))
        for score, (k, s, e) in sorted(zip(scores, open_ones), key=lambda x: (-x[0], x[1])):
            if score >= model.threshold and all(e <= x[1] or s >= x[2] for x in chosen):
                chosen.append((k, s, e, float(score), False))
    return [(KINDS[k], *rest) for k, *rest in sorted(chosen)]


def spans(text: Column, model: Model) -> Column:
    """All personal data of a text, ordered by kind (as in KINDS) and start."""

    @F.pandas_udf(SPANS)
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        names = ("kind", "start", "end", "score", "certain")
        for texts in batches:
            yield pd.Series([[dict(zip(names, x)) for x in find_spans(t or "", model)]
                             for t in texts], dtype=object)

    return found(text)


def redact(text: Column, found: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans
    become one, named for the first."""

    @F.pandas_udf("string")
    def redacted(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for t, own in zip(texts, spans):
            parts, at = [], 0
            for x in sorted(own if t and own is not None else [], key=lambda x: (x["start"], -x["end"])):
                if x["start"] >= at:
                    parts += [t[at:x["start"]], f"<{x['kind']}>"]
                at = max(at, x["end"])
            out.append(None if t is None else "".join(parts) + t[at:])
        return pd.Series(out, dtype=object)

    return redacted(text, found)
