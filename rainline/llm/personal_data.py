"""Finding personal data: fixed patterns, and a linear-chain CRF over word shapes for what they miss."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainline.llm import crf
from rainline.llm.batches import slices

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, end, place of the kind in KINDS

#: The labelled table the field is trained on; all people, numbers and addresses are made up. ``[kind words]`` marks a span.
TRAINING_LINES = """
write to [email jane.roe@mail.example.com] before noon
her address is [email j_roe77@post.example.org] , not the old one
[email info@example.net] answers within a day
cc [email max.muster@firma.example.de] and the team
und schreib an [email post.stelle@amt.example.de] bitte
mail from [email roe.21@mail3.example.com] arrived late
reach me at [email roe@localhost] inside the office
the host [ip 192.0.2.17] did not answer
login from [ip 198.51.100.4] at night
[ip 203.0.113.250] was blocked for an hour
le serveur [ip 10.0.12.7] est en panne
the router at [ip 172.16.254.1] needs an update
charge card [card 4111111111111111] today
paid with [card 5500 0000 0000 0004] in the shop
card number [card 4012-8888-8888-1881] expires soon
la tarjeta [card 4242424242424242] fue aceptada
sur la carte [card 378282246310005] hier
call [phone +1 (555) 010-0199] after six
phone [phone (555) 010-0142] for details
my number is [phone 555-010-0177] now
ruf [phone +49 30 5550101] an
dial [phone +44 20 7946 0958] from abroad
tel [phone (212) 555-0123] or come by
tel [phone 030 5550 1077] bis abends
ruf an unter [phone 0171 5550 188] bitte
telefon [phone 089 5550 1999] oder schreib
phone [phone 020 7946 0123] before nine
appelez le [phone +33 1 55 50 10 10] demain
fax [phone 555-010-0111] still works
at home [phone +1 (555) 010-3471] is best
order 4111111111111112 was shipped
invoice 9807915762804491 is open
the record 1234567890123456 was deleted
part no 5500000000000005 is sold out
licensed under version 4.0. of the terms
version 2.10.3 fixes the bug in 2.9.1
chapter 3. starts on page 117.
see section 4.1.2.3.4 of the manual
born on 12-04-1987 in a small town
from 2019-03-01 to 2021-12-31 only
the score was 3-2 after 90 minutes
token = "9b1de0c4a7f35b82cc10" expires
token = "04dbab91ab85687d33eeaaf9ac699e1188f962" is secret
commit 7f3e2a1 broke the build
about 1,250,000 people and 35% more
it cost 19.99 at noon on day 3
meet @ noon near gate 12
follow @janeroe for news
room 101 , floor 3 , house 27
in 1999 and 2004 we won 4 to 1
[phone 01 55 50 77 31] est mon nouveau numero
composez le [phone 02 55 50 91 16] avant midi
mobil [phone 0160 5550 41] geht immer
call us at [phone 0131 555 0190] today
kto AT61 1904 3002 3457 3201 is closed
iban DE12 5001 0517 0000 0001 23 for the rent
konto DE44 1002 0030 5550 0000 99 bei der bank
iban FR76 3000 6000 0112 3456 7890 189 pour le loyer
isbn 978-3-16-148410-0 is out of print
from 10:30 to 11:45 every day
"""

_BLANKS = " \t\n\v\f\r"
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_MARKED = re.compile(r"[0-9@]")
_MARKED_WORD = re.compile(r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits that fails from its start fails from everywhere inside, so these only start at the first digit.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = "0246813579"
    return sum(int(d if i % 2 == 0 else doubled[int(d)]) for i, d in enumerate(reversed(digits))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _small(digits: str) -> bool:
    """Whether a numeral of any length is at most 255."""
    digits = digits.lstrip("0")
    return len(digits) <= 3 and int(digits or 0) <= 255


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, leftmost and without overlap within a kind."""
    found: list[Span] = []
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and _LOCAL.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            end = domain.end()
            found.append((start, end, 0))
        at = text.find("@", max(end, at + 1))
    found += [(m.start(), m.end(), 1) for m in _IP.finditer(text) if all(_small(p) for p in m[0].split("."))]
    found += [(m.start(), m.end(), 2) for m in _CARD.finditer(text) if 12 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    if "+" in text:
        found += [(m.start(), m.end(), 3) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], s[2]))


def shape(word: str) -> tuple[str, ...]:
    """What the field sees of a word: its form, with letters and digits replaced, and a few facts."""
    core = word.strip(".,;:!?\"'*#$%&<>|")
    digits = _digits(core)
    form = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]+", lambda m: "d" * min(len(m[0]), 4), core))[:24]
    facts = [f"form {form}", f"digits {min(len(digits), 20) // 3}"]
    if not digits:
        facts += ["no digit", f"word {core.lower()}"]
    if digits and core[0].isalpha():
        facts.append("letter first")
    if "@" in core[1:-1]:
        facts.append("inner at")
    if re.fullmatch(r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}", core):
        facts.append("four parts")
    if len(digits) >= 12 and len(digits) >= len(core) - 3:
        facts.append("check digit" if luhn(digits) else "no check digit")
    return tuple(facts)


def facts_of(words: list[str]) -> list[list[str]]:
    """Each word's shape with its neighbours'."""
    shapes = [("edge",), *map(shape, words), ("edge",)]
    return [[*own, *(f"before {f}" for f in left), *(f"after {f}" for f in right)]
            for left, own, right in zip(shapes, shapes[1:], shapes[2:])]


def _labelled(lines: str) -> Iterator[tuple[list[str], list[int]]]:
    for line in filter(None, lines.split("\n")):
        words, labels, kind = [], [], 0
        for word in line.split():
            if word[0] == "[" and word[1:] in KINDS:
                kind = KINDS.index(word[1:]) + 1
                continue
            words.append(word.removesuffix("]"))
            labels.append(kind)
            if word[-1] == "]":
                kind = 0
        yield words, labels


@cache
def trained(lines: str = TRAINING_LINES) -> tuple[dict[str, int], crf.Field]:
    """The number of every fact in the labelled lines, and the field fitted on them."""
    rows = list(_labelled(lines))
    facts = [f for words, _ in rows for f in facts_of(words)]
    number = {name: i for i, name in enumerate(dict.fromkeys(name for f in facts for name in f))}
    features = np.zeros((len(facts), len(number)))
    for i, names in enumerate(facts):
        features[i, [number[name] for name in names]] = 1
    labels = np.array([k for _, labels in rows for k in labels])
    return number, crf.train(features, labels, np.array([len(w) for w, _ in rows]), len(KINDS) + 1)


def _words_before(text: str, low: int, end: int) -> list[re.Match]:
    """The last two words between two places, however long they are."""
    found: list[re.Match] = []
    while len(found) < 2:
        while end > low and text[end - 1] in _BLANKS:
            end -= 1
        start = end
        while start > low and text[start - 1] not in _BLANKS:
            start -= 1
        if start == end:
            break
        found.insert(0, _WORD.match(text, start, end))
        end = start
    return found


def _windows(text: str) -> Iterator[list[re.Match]]:
    """Words with a digit or an at sign, each with two words on either side; overlapping windows are one.

    Words of letters alone can't be personal data of these kinds, so the field needn't see the rest.
    """
    window: list[re.Match] = []
    for marked in _MARKED_WORD.finditer(text):
        start = marked.start()
        held = window[-1].end() if window else 0
        if start >= held:
            before = _words_before(text, held, start)
            if window and _WORD.search(text, held, before[0].start() if before else start):
                yield window
                window = []
            window += [*before, marked]
        # The window already holds this word, and at most one after it.
        for _ in range(2 - (window[-1].start() > start)):
            word = _WORD.search(text, window[-1].end())
            if not word:
                break
            window.append(word)
    if window:
        yield window


def shape_spans(texts: list[str], model: tuple[dict[str, int], crf.Field]) -> list[list[Span]]:
    """Spans the field finds in each text, decoded for all texts in one batch."""
    number, field = model
    windows = [(i, w) for i, text in enumerate(texts) if _MARKED.search(text) for w in _windows(text)]
    found: list[list[Span]] = [[] for _ in texts]
    if not windows:
        return found
    facts = [[number[n] for n in names if n in number] for _, w in windows for names in facts_of([m[0] for m in w])]
    counts = np.array([len(f) for f in facts])
    scores = np.zeros((len(facts), len(KINDS) + 1))
    np.add.at(scores, np.repeat(np.arange(len(facts)), counts), field.weights[np.array([n for f in facts for n in f], np.int64)])
    labels = iter(crf.viterbi(scores, field.moves, np.array([len(w) for _, w in windows])).tolist())
    for i, window in windows:
        last = 0
        for word, label in zip(window, labels):
            if label and label == last:
                start, _, kind = found[i].pop()
                found[i].append((start, word.end(), kind))
            elif label:
                found[i].append((word.start(), word.end(), label - 1))
            last = label
    return [[s for s in map(lambda span: _trimmed(text, span), spans) if s] for text, spans in zip(texts, found)]


#: Digits a span of each kind has at least, and at most.
_DIGITS_OF = {0: (0, 1000), 1: (4, 12), 2: (12, 19), 3: (7, 15)}


def _trimmed(text: str, span: Span) -> Span | None:
    """The span without punctuation at its edges, if it can be what its label says."""
    start, end, kind = span
    while start < end and not (text[start].isalnum() or text[start] in "+("):
        start += 1
    while end > start and not text[end - 1].isalnum():
        end -= 1
    least, most = _DIGITS_OF[kind]
    fits = least <= len(_digits(text[start:end])) <= most and (kind != 0 or "@" in text[start + 1:end - 1])
    return (start, end, kind) if fits else None


def _apart(spans: list[Span], others: list[Span]) -> list[Span]:
    """Those of ``spans`` that touch none of ``others``; both ascend by their start."""
    reach = [0, *accumulate((end for _, end, _ in others), max)]  # how far the first few of the others extend
    starts = [start for start, _, _ in others]
    return [s for s in spans if reach[bisect_left(starts, s[1])] <= s[0]]


def find_spans(texts: list[str], model: tuple[dict[str, int], crf.Field]) -> Iterator[tuple[list[Span], list[Span]]]:
    """For each text the patterns' spans, and these with the field's spans that touch none of them."""
    for text, more in zip(texts, shape_spans(texts, model)):
        base = pattern_spans(text) if _MARKED.search(text) else []
        free = _apart(more, base)
        yield base, sorted(base + free, key=lambda s: (s[0], s[2]))


def as_text(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, end, kind in spans)


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``base`` and ``spans`` of every document: ``kind:start:end`` joined by commas.

    Positions are code points, the end exclusive. ``base`` has the fixed
    patterns' spans, ``spans`` also what the field adds. NULL and empty texts
    have none; repeated rows are repeated.
    """
    schema = docs.select(F.col(key), F.lit("").alias("base"), F.lit("").alias("spans")).schema
    model = trained()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            found = [(as_text(base), as_text(every)) for base, every in find_spans(texts, model)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([b for b, _ in found], pa.string()), pa.array([s for _, s in found], pa.string())],
                names=schema.names)

    return docs.select(F.col(key), F.col(text).alias("text")).mapInArrow(run, schema)
