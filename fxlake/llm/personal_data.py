"""Personal data in texts: exact patterns, and a conditional random field for other ways of writing it.

The patterns find addresses, card and phone numbers in their usual form. The
field labels tokens by their shape and neighbours and finds variants that the
patterns miss. It is trained on a small table of labelled examples. Every kind
holds a digit, a spelled-out dot, or a dotted name after a spelled-out or detached
at sign, so the field reads the surroundings of those.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

#: Labelled examples, made up for training: [kind text] marks personal data.
EXAMPLES = """
Write to [email jane.roe at example dot org] before noon.
Contact [email sam (at) example (dot) com] for the keys.
My address is [email lee_7 at mail dot example dot net], thanks.
Mail [email kim [at] example [dot] edu] or come by.
Send it to [email pat@example.com] and wait.
Write to [email jane at example.org] before noon.
Contact [email sam (at) example.com] for the keys.
Mail [email kim [at] mail.example.edu] or come by.
My address is [email lee.roe at example.net], thanks.
Ask [email pat @ example.com] for a copy.
Look at example.org for the rest.
The notes are at www.example.com now.
More is found at example.net, they say.
He met ann at the station and spoke at length.
We looked at example 4 and at page 12 of the book.
There is a dot at the end of line 7.
Call [phone (212) 555-0143] after six.
Her number is [phone 212-555-0187] at work.
Ring [phone 415 555 0162] today.
Phone: [phone 303.555.0119] or come by.
Try [phone +44 20 7946 0958] instead.
Call [phone (988) 555-0175], then wait.
Call [phone +1 (312) 555-0188] 204417733 at noon.
The order 4411 was sent in 2019 with 12 parts.
Licensed under version 2.0 and version 3.1 of the terms.
Between 1990 and 2004 prices rose by 12.5 percent.
The table lists 100 200 300 and 4000 units.
On 2021-03-04 at 10:15 the train left.
In 12-14 days we get 10-20 boxes.
The code 4565410125667261 opened nothing.
It holds 123456789012 rows and 98765432 keys.
password=e3b3ed3cc8548923d6 is stored there.
The token 0641917ea4e9feb9cda83477b57ac265 has ended.
Build 10.4.2 came after 10.4.1 and 9.8.
Section 4.2.1 and item 3.1.4.1 follow.
Pay with [card 4111-1111-1111-1111] now.
Card [card 4012 8888 8888 1881] was used.
The host [ip 192.0.2.17] answered.
Ping [ip 198.51.100.23] again.
The score was 3-2 and then 101-99.
Part 555-0143 is in box 212.
Read pages 212 to 555 and note 0143.
"""

_TOKEN = re.compile(r"\w+|[^\w\s]")
_ANCHOR = re.compile(r"[0-9]+|\b[Dd][Oo][Tt]\b|(?:\b[Aa][Tt]\b|@)(?=[\s)\]}>]{0,4}[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)*?\.[A-Za-z]{2})")
_SPELLED = re.compile(r"(?:@|\bat\b).*(?:\bdot\b|\.[a-z]{2})", re.I)
#: Words before "at" and the name of a site where no address is meant.
_PLACED = frozenset(
    "is are was were be been look looks looked looking see seen find found available hosted live lives work works worked"
    " working read online more it them us me here there site page pages published posted listed sold".split())
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*\Z")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Personal data in its usual form, by start and then kind; spans of one kind never overlap."""
    spans: list[Span] = []
    done = 0
    at = text.find("@")
    while at >= 0:  # from each @ outwards: a search for the whole pattern tries every word
        start = at
        while start > done and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            spans.append(("email", start, found.end()))
            done = found.end()
        at = text.find("@", max(at + 1, done))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
            spans.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            spans.append(("phone", *m.span()))
    return in_order(spans)


def in_order(spans: Iterable[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]) if s[0] in KINDS else len(KINDS), s[0], s[2]))


def shape(token: str) -> str:
    """A token's form: its length and value matter for digits, its characters for signs."""
    if token.isdigit():
        return f"digits{min(len(token), 9)}"
    low = token.lower()
    if low in ("at", "dot"):
        return low
    if low in _PLACED:
        return "placed"
    if token.isalpha():
        return "word"
    return "mixed" if len(token) > 1 or token.isalnum() or token == "_" else token


class Field:
    """A linear-chain conditional random field over token shapes with a window of two tokens to each side."""

    def __init__(self, examples: list[tuple[str, list[Span]]], steps: int = 300, decay: float = 0.003):
        kinds = sorted({kind for _, spans in examples for kind, _, _ in spans})
        self.labels = ["", *(f"{edge}{kind}" for kind in kinds for edge in ("B", "I"))]
        self.features: dict[str, int] = {}
        chains = []
        for text, spans in examples:
            tokens = list(_TOKEN.finditer(text))
            wanted = np.zeros(len(tokens), int)
            for i, t in enumerate(tokens):
                for kind, start, end in spans:
                    if start <= t.start() < end:
                        wanted[i] = self.labels.index(("B" if t.start() == start else "I") + kind)
            if tokens:
                chains.append((self.encode([t[0] for t in tokens], learn=True), wanted))
        n = len(self.labels)
        self.emit, self.step = np.zeros((len(self.features) + 1, n)), np.zeros((n, n))
        # An inside label only follows the same kind.
        self.barred = np.array([[-1e4 if b[:1] == "I" and a[1:] != b[1:] else 0.0 for b in self.labels] for a in self.labels])
        self.first = np.array([-1e4 if b[:1] == "I" else 0.0 for b in self.labels])
        self.fit(chains, steps, decay)

    def encode(self, tokens: list[str], learn: bool = False) -> np.ndarray:
        """Feature numbers per token: its own shape, those around it, and their pairs; -1 where unknown."""
        shapes = ["<", "<", *map(shape, tokens), ">", ">"]
        rows = []
        for i in range(2, len(shapes) - 2):
            s = shapes[i]
            names = (f"0{s}", f"-{shapes[i - 1]}", f"+{shapes[i + 1]}", f"-0{shapes[i - 1]} {s}", f"0+{s} {shapes[i + 1]}",
                     f"=-{shapes[i - 2]} {shapes[i - 1]} {s}", f"=+{s} {shapes[i + 1]} {shapes[i + 2]}",
                     f"=={shapes[i - 1]} {s} {shapes[i + 1]}")
            rows.append([self.features.setdefault(n, len(self.features)) if learn else self.features.get(n, -1) for n in names])
        return np.array(rows)

    def fit(self, chains: list, steps: int, decay: float) -> None:
        """Adam on the conditional likelihood."""
        moments = [[np.zeros_like(w), np.zeros_like(w)] for w in (self.emit, self.step)]
        for t in range(1, steps + 1):
            slopes = [decay * self.emit, decay * self.step]
            for x, y in chains:
                e, s = self.emit[x].sum(1), self.step + self.barred
                forward, backward = np.zeros_like(e), np.zeros_like(e)
                forward[0] = e[0] + self.first
                for i in range(1, len(e)):
                    forward[i] = e[i] + np.logaddexp.reduce(forward[i - 1][:, None] + s, axis=0)
                for i in range(len(e) - 2, -1, -1):
                    backward[i] = np.logaddexp.reduce(s + (e[i + 1] + backward[i + 1])[None], axis=1)
                total = np.logaddexp.reduce(forward[-1])
                off = np.exp(forward + backward - total)
                off[np.arange(len(y)), y] -= 1
                np.add.at(slopes[0], x, off[:, None, :] / len(chains))
                for i in range(1, len(e)):
                    slopes[1] += np.exp(forward[i - 1][:, None] + s + (e[i] + backward[i])[None] - total) / len(chains)
                    slopes[1][y[i - 1], y[i]] -= 1 / len(chains)
            for w, slope, m in zip((self.emit, self.step), slopes, moments, strict=True):
                m[0] = 0.9 * m[0] + 0.1 * slope
                m[1] = 0.99 * m[1] + 0.01 * slope**2
                w -= 0.1 * (m[0] / (1 - 0.9**t)) / (np.sqrt(m[1] / (1 - 0.99**t)) + 1e-8)
        self.emit[-1] = 0  # for unknown features

    def decode(self, tokens: list[str]) -> list[str]:
        """The most likely labels (Viterbi)."""
        e, s = self.emit[self.encode(tokens)].sum(1), self.step + self.barred
        best, back = e[0] + self.first, np.zeros(e.shape, int)
        for i in range(1, len(e)):
            ways = best[:, None] + s
            back[i] = ways.argmax(0)
            best = ways.max(0) + e[i]
        path = [int(best.argmax())]
        for i in range(len(e) - 1, 0, -1):
            path.append(int(back[i][path[-1]]))
        return [self.labels[k] for k in reversed(path)]


def parse_examples(marked: str) -> list[tuple[str, list[Span]]]:
    """Lines with ``[kind text]`` marks as plain texts and spans."""
    out = []
    for line in marked.strip().splitlines():
        text, spans, at = "", [], 0
        for m in re.finditer(rf"\[({'|'.join(KINDS)}) ((?:[^\[\]]|\[[a-z]+\])+)\]", line):
            text += line[at:m.start()]
            spans.append((m[1], len(text), len(text) + len(m[2])))
            text += m[2]
            at = m.end()
        out.append((text + line[at:], spans))
    return out


def likely_spans(text: str, model: Field, known: list[Span], around: int = 40) -> list[Span]:
    """What the field finds outside the known spans, checked for the digits that its kind needs."""
    covered = sorted((start, end) for _, start, end in known)
    parts: list[list[int]] = []
    k = 0
    for m in _ANCHOR.finditer(text):
        while k < len(covered) and covered[k][1] <= m.start():
            k += 1
        if k < len(covered) and covered[k][0] < m.end():
            continue
        done = parts[-1][1] if parts else 0
        begin, end = max(done, m.start() - around), max(done, min(len(text), m.end() + around))
        # No part begins or ends inside a name, however long.
        while begin > done and not text[begin - 1].isspace():
            begin -= 1
        while end < len(text) and not text[end].isspace():
            end += 1
        if parts and begin <= done:
            parts[-1][1] = end
        else:
            parts.append([begin, end])
    found = []
    for begin, end in parts:
        tokens = [m for m in _TOKEN.finditer(text, begin, end)]
        labels = model.decode([m[0] for m in tokens])
        for i, label in enumerate(labels):
            if label[:1] == "B":
                j = i
                while j + 1 < len(labels) and labels[j + 1] == "I" + label[1:]:
                    j += 1
                span = (label[1:], tokens[i].start(), tokens[j].end())
                if plausible(text, span) and not any(s < span[2] and span[1] < e for _, s, e in known):
                    found.append(span)
    return found


def plausible(text: str, span: Span) -> bool:
    """Whether a likely span has the digits of its kind."""
    content = text[span[1]:span[2]]
    digits = re.sub(r"[^0-9]", "", content)
    if span[0] == "card":
        return 12 <= len(digits) <= 19 and luhn(digits)
    if span[0] == "phone":
        return 9 <= len(digits) <= 15
    if span[0] == "ip":
        return len(parts := re.findall(r"[0-9]+", content)) == 4 and all(len(p) <= 3 and int(p) <= 255 for p in parts)
    return span[0] != "email" or bool(_SPELLED.search(content))


def redact(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in brackets; spans that overlap are replaced as one."""
    out, done = [], 0
    for kind, start, end in in_order(spans):
        if start >= done:
            out += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


SPANS = "array<struct<kind:string,start:int,end:int>>"


def personal_data(examples: list[tuple[str, list[Span]]] | None = None):
    """A function of a text column: struct of ``base`` and ``spans`` (arrays of kind, start, end) and ``redacted``.

    ``base`` holds what the patterns find, ``spans`` also what the field adds.
    Offsets count code points, ends are exclusive. A null text has no spans and
    stays null; an empty one has none.
    """
    model = Field(parse_examples(EXAMPLES) if examples is None else examples)

    @F.pandas_udf(f"base {SPANS}, spans {SPANS}, redacted string")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            base = pattern_spans(text) if text else []
            spans = in_order(base + likely_spans(text, model, base)) if text else []
            rows.append((*([dict(zip(("kind", "start", "end"), s, strict=True)) for s in found] for found in (base, spans)),
                         redact(text, spans) if text else text))
        return pd.DataFrame(rows, columns=["base", "spans", "redacted"])

    return find.asNondeterministic()
