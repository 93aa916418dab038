"""Licence scans: ordered signature rules gated by keywords.

A text is reduced to its lower-case words. One automaton pass finds which keywords occur;
only the rules with a keyword present run, in priority order. A detection that lies
inside the words of a kept detection of the same or a higher priority is suppressed, so
"gnu lesser general public license version 3" is not also reported as a bare mention.
Phrases in ``PHRASES`` are always reported, wherever their words stand.

Each licence below yields one rule per way of writing it: a notice ("licensed under ..."),
an identifier line, an address, and the bare name. Null and empty texts have no detections.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Phrase and label of the mentions that are always reported.
PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))

#: Licence: identifier, keywords of which any mention has one, pattern of its name. A pattern applies
#: to lower-case words separated by single spaces; V stands for "version" or "v", if any.
LICENCES = r"""
0bsd | bsd 0bsd | (?:zero clause bsd|bsd zero clause|0bsd)
afl-3.0 | academic | academic free licen[sc]e V3(?: 0)?
agpl-3.0 | affero | (?:gnu )?affero general public licen[sc]e V3(?: 0)?
agpl | affero | (?:gnu )?affero general public licen[sc]e
apache-1.1 | apache | apache (?:software )?licen[sc]e V1 1
apache-2.0 | apache | apache (?:software )?licen[sc]e V2(?: 0)?
apsl-2.0 | apple | apple public source licen[sc]e V2(?: 0)?
artistic-1.0 | artistic | (?:perl )?artistic licen[sc]e V1(?: 0)?
artistic-2.0 | artistic | artistic licen[sc]e V2(?: 0)?
blueoak-1.0.0 | oak | blue oak model licen[sc]e(?: V1 0 0)?
bsl-1.0 | boost | boost software licen[sc]e(?: V1 0)?
bsd-1-clause | bsd | (?:1|one) clause bsd|bsd (?:1|one) clause
bsd-2-clause | bsd | (?:(?:2|two) clause|simplified|freebsd) bsd|bsd (?:2|two) clause
bsd-3-clause | bsd | (?:(?:3|three) clause|new|modified|revised) bsd|bsd (?:3|three) clause
bsd-4-clause | bsd | (?:(?:4|four) clause|original) bsd|bsd (?:4|four) clause
bsd | bsd | bsd(?: style)? licen[sc]e
busl-1.1 | business | business source licen[sc]e(?: V1 1)?
cc0-1.0 | cc0 zero | (?:creative commons zero|cc0)(?: V?1 0)?(?: universal)?
cc-by-1.0 | by attribution | (?:cc|creative commons) (?:by|attribution) V?1 0
cc-by-2.0 | by attribution | (?:cc|creative commons) (?:by|attribution) V?2 0
cc-by-2.5 | by attribution | (?:cc|creative commons) (?:by|attribution) V?2 5
cc-by-3.0 | by attribution | (?:cc|creative commons) (?:by|attribution) V?3 0
cc-by-4.0 | by attribution | (?:cc|creative commons) (?:by|attribution) V?4 0
cc-by-sa-3.0 | sa | cc by sa V?3 0
cc-by-sa-4.0 | sa | cc by sa V?4 0
cc-by-sa | alike sharealike | creative commons attribution share ?alike
cc-by-nc-3.0 | nc | cc by nc V?3 0
cc-by-nc-4.0 | nc | cc by nc V?4 0
cc-by-nc | commercial noncommercial | creative commons attribution non ?commercial
cc-by-nd-4.0 | nd | cc by nd V?4 0
cc-by-nd | derivatives noderivatives | creative commons attribution no ?derivatives
cc-by-nc-sa-3.0 | nc | cc by nc sa V?3 0
cc-by-nc-sa-4.0 | nc | cc by nc sa V?4 0
cc-by-nc-nd-3.0 | nc | cc by nc nd V?3 0
cc-by-nc-nd-4.0 | nc | cc by nc nd V?4 0
cddl-1.0 | distribution | common development and distribution licen[sc]e(?: V1(?: 0)?)?
cddl-1.1 | distribution | common development and distribution licen[sc]e V1 1
cecill-2.1 | cecill | cecill(?: free software)?(?: licen[sc]e)?(?: (?:agreement )?V2 1)?
cpal-1.0 | attribution | common public attribution licen[sc]e(?: V1(?: 0)?)?
cpl-1.0 | common | common public licen[sc]e(?: V1(?: 0)?)?
ecl-2.0 | educational | educational community licen[sc]e(?: V2(?: 0)?)?
epl-1.0 | eclipse | eclipse public licen[sc]e V1(?: 0)?
epl-2.0 | eclipse | eclipse public licen[sc]e V2(?: 0)?
epl | eclipse | eclipse public licen[sc]e
edl-1.0 | eclipse | eclipse distribution licen[sc]e(?: V1(?: 0)?)?
eupl-1.1 | european | european union public licen[sc]e V1 1
eupl-1.2 | european | european union public licen[sc]e(?: V1 2)?
gfdl-1.1 | documentation | (?:gnu )?free documentation licen[sc]e V1 1
gfdl-1.2 | documentation | (?:gnu )?free documentation licen[sc]e V1 2
gfdl-1.3 | documentation | (?:gnu )?free documentation licen[sc]e(?: V1 3)?
gpl-1.0 | general | (?:gnu )?general public licen[sc]e V1(?: 0)?
gpl-2.0 | general | (?:gnu )?general public licen[sc]e V2(?: 0)?
gpl-3.0 | general | (?:gnu )?general public licen[sc]e V3(?: 0)?
gpl | gpl | gnu gpl|gpl licen[sc]e
hpnd | historical | historical permission notice and disclaimer
icu | icu | icu licen[sc]e
ijg | jpeg | independent jpeg group
ipl-1.0 | ibm | ibm public licen[sc]e(?: V1(?: 0)?)?
isc | isc | isc licen[sc]e
lgpl-2.0 | library | (?:gnu )?library general public licen[sc]e(?: V2(?: 0)?)?
lgpl-2.1 | lesser | (?:gnu )?lesser general public licen[sc]e V2 1
lgpl-3.0 | lesser | (?:gnu )?lesser general public licen[sc]e V3(?: 0)?
lgpl | lesser | (?:gnu )?lesser general public licen[sc]e
lppl-1.3c | latex | latex project public licen[sc]e(?: V1 3c?)?
mit-0 | attribution | mit no attribution
mit | mit expat | mit(?: x11)? licen[sc]e|expat licen[sc]e
mpl-1.0 | mozilla | mozilla public licen[sc]e V1(?: 0)?
mpl-1.1 | mozilla | mozilla public licen[sc]e V1 1
mpl-2.0 | mozilla | mozilla public licen[sc]e V2(?: 0)?
mpl | mozilla | mozilla public licen[sc]e
ms-pl | microsoft | microsoft public licen[sc]e
ms-rl | microsoft | microsoft reciprocal licen[sc]e
mulan-psl-2.0 | mulan | mulan (?:permissive software|psl) licen[sc]e(?: V2)?
ncsa | ncsa | (?:university of illinois )?ncsa open source licen[sc]e
npl-1.1 | netscape | netscape public licen[sc]e(?: V1 1)?
odbl-1.0 | database | open (?:data commons open )?database licen[sc]e
odc-by-1.0 | data | open data commons attribution licen[sc]e
ofl-1.1 | font | (?:sil )?open font licen[sc]e(?: V1 1)?
openssl | openssl | openssl licen[sc]e
osl-3.0 | open | open software licen[sc]e(?: V3(?: 0)?)?
pddl-1.0 | dedication | (?:open data commons )?public domain dedication
php-3.01 | php | php licen[sc]e(?: V3(?: 01)?)?
postgresql | postgresql | postgresql licen[sc]e
psf-2.0 | python | python(?: software foundation)? licen[sc]e(?: V2)?
qpl-1.0 | q | q public licen[sc]e(?: V1(?: 0)?)?
ruby | ruby | ruby licen[sc]e
sspl-1.0 | server | server side public licen[sc]e(?: V1(?: 0)?)?
unicode-3.0 | unicode | unicode licen[sc]e(?: V3)?
unlicense | unlicense | (?:the )?unlicense
upl-1.0 | universal | universal permissive licen[sc]e(?: V1(?: 0)?)?
vim | vim | vim licen[sc]e
w3c | w3c | w3c software(?: notice and)? licen[sc]e
wtfpl | want | do what the fuck you want to public licen[sc]e
x11 | x11 | x11 licen[sc]e
zlib | zlib | zlib(?: libpng)? licen[sc]e
zpl-2.1 | zope | zope public licen[sc]e(?: V2 1)?
"""

#: Notices that name no licence: label, keywords, pattern.
NOTICES = r"""
all-rights-reserved | reserved | all rights reserved
public-domain | domain | (?:released|placed|dedicated) (?:in ?to|in|to) the public domain
proprietary | proprietary | proprietary and confidential|confidential and proprietary
mit | charge | permission is hereby granted free of charge to any person obtaining a copy
bsd | redistribution | redistribution and use in source and binary forms
isc | purpose | permission to use copy modify and or distribute this software for any purpose
"""

#: Template of a rule, its priority (lower runs first) and how sure a detection is.
FORMS = (
    (r"spdx licen[sc]e identifier ID(?: only| or later)?", 0, 1.0),
    (r"(?:licen[sc]ed|released|distributed|available|published) (?:to you )?(?:under|according to) "
     r"(?:the )?(?:terms (?:and conditions )?of )?(?:the )?(?:NAME)(?: licen[sc]e)?", 1, 0.95),
    (r"(?:opensource org licen[sc]es|spdx org licen[sc]es|choosealicense com licenses) ID", 2, 0.9),
    (r"(?:NAME)", 3, 0.7),
)

DETECTION = ("label", "rule_priority", "first_word", "last_word", "confidence", "phrase")
RESULT = ("struct<n_words:bigint,detections:array<struct<label:string,rule_priority:int,"
          "first_word:bigint,last_word:bigint,confidence:double,phrase:boolean>>>")

_WORD_BYTES = bytes(int(48 <= b <= 57 or 97 <= b <= 122 or b >= 128) for b in range(256))
_WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Every rule needs one of these somewhere in the text.
_STEMS = (b"licen", b"cc0", b"gpl", b"bsd", b"reserved", b"domain", b"creative", b"cc",
          b"proprietary", b"permission", b"redistribution", b"mit", b"disclaimer", b"jpeg",
          b"dedication", b"zero", b"cecill")


def _table(text: str) -> list[list[str]]:
    return [[part.strip() for part in line.split(" | ")] for line in text.strip().splitlines()]


@cache
def rules() -> tuple[list[tuple], ahocorasick.Automaton]:
    """(priority, label, confidence, phrase, keywords, compiled pattern) of every rule in the
    order they run, and the automaton of their keywords."""
    found = []
    for phrase, label in PHRASES:
        found.append((4, label, 0.6, True, phrase.split()[:1], phrase))
    for label, keys, name in _table(LICENCES):
        name = re.sub(r"V\?", r"(?:version |v ?)?", name)
        name = re.sub("V(?=[0-9])", "(?:version |v ?)?", name)
        written = re.sub("[-.]", " ", label)
        for form, priority, confidence in FORMS:
            own = written.split()[:1] if "ID" in form else keys.split()
            pattern = form.replace("ID", written).replace("NAME", name)
            found.append((priority, label, confidence, False, own, pattern))
    for label, keys, pattern in _table(NOTICES):
        found.append((1, label, 0.8, False, keys.split(), pattern))
    found = [(*x[:5], re.compile(f"(?<= )(?:{x[5]})(?= )".encode())) for x in
             sorted(found, key=lambda x: x[0])]
    keywords = ahocorasick.Automaton()
    for key in {key for x in found for key in x[4]}:
        keywords.add_word(f" {key} ", key)
    keywords.make_automaton()
    return found, keywords


def scan(text: str | None) -> tuple[int, list[tuple]]:
    """Number of words of a text, and its detections in the order of DETECTION."""
    raw = (text or "").encode("utf-8", "replace").lower()  # bytes: only A-Z change
    inside = np.frombuffer(raw.translate(_WORD_BYTES), np.uint8)
    n_words = int(np.count_nonzero(inside[1:] > inside[:-1]) + (inside[0] if len(raw) else 0))
    if not any(stem in raw for stem in _STEMS):
        return n_words, []
    words = b" " + b" ".join(_WORDS.findall(raw)) + b" "
    all_rules, keywords = rules()
    # keywords share the space between them, so each is looked for with its own spaces
    present = {key for _, key in keywords.iter(words.decode("utf-8", "replace").replace(" ", "  "))}
    found, kept, covered = [], [], []
    for priority, label, confidence, phrase, keys, pattern in all_rules:
        if not present.isdisjoint(keys):
            found += [(priority, m.start() - m.end(), m.start(), m.end(), label, confidence, phrase)
                      for m in pattern.finditer(words)]
    for priority, _, start, end, label, confidence, phrase in sorted(found):
        if not phrase and any(s <= start and end <= e for s, e in covered):
            continue
        if not phrase:
            covered.append((start, end))
        first = words.count(b" ", 0, start) - 1
        last = first + words.count(b" ", start, end)
        kept.append((start, end, label, priority, first, last, confidence, phrase))
    return n_words, [x[2:] for x in sorted(kept)]


def detections(text: Column) -> Column:
    """n_words and the detections of a text by position; word numbers start at 0 and
    last_word is included."""

    @F.pandas_udf(RESULT)
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = [scan(t) for t in texts]
            yield pd.DataFrame({"n_words": [n for n, _ in rows], "detections": pd.Series(
                [[dict(zip(DETECTION, x)) for x in own] for _, own in rows], dtype=object)})

    return found(text)
