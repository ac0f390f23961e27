"""Find personal data in texts: fixed formats and what a boosted-tree model adds to them.

Generators with high recall propose spans, which may overlap: e-mail addresses,
IP addresses, card and phone numbers in their fixed formats, and looser ones
such as phone numbers without a country code or addresses written with "at".
Spans in a fixed format are always personal data. The others are judged by
gradient-boosted trees over their form and context, with one threshold per kind,
calibrated on candidates the trees did not learn from.

No labels are given, so the trees learn from two kinds of evidence. Where the
format tells what a candidate is, such as a country code or the same number with
one elsewhere in the text, they see form and context. Where the words before it
tell, such as "call" or "order", they see the form alone. So they know the same
forms where nothing points them out. A candidate whose own surroundings speak
against it is never covered.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone"]
# Learn from at most this many candidates, those with the smallest hash of their text and position.
SAMPLE_ROWS = 20_000
TREES, DEPTH, RATE = 40, 3, 0.2
PRECISION = 0.95

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOOSE = [
    ("email", re.compile(r"[A-Za-z0-9._%+-]{1,64} ?(?:\(at\)|\[at\]) ?[A-Za-z0-9-]{1,63}"
                         r"(?: ?(?:\.|\(dot\)|\[dot\]) ?[A-Za-z0-9-]{1,63}){1,4}", re.I)),
    ("phone", re.compile(r"(?<![0-9+.])(?:\([0-9]{2,5}\)|[0-9]{2,5})(?:[ .-]?[0-9]{2,5}){2,4}(?![0-9])")),
    ("card", re.compile(r"(?<![0-9])[0-9]{4}(?:[ ./_-]{1,3}[0-9]{4}){3}(?![0-9])")),
]
_AT = re.compile(r"\(at\)|\[at\]", re.I)
_SPELLED = [(re.compile(r" ?(?:\(at\)|\[at\]) ?", re.I), "@"), (re.compile(r" ?(?:\(dot\)|\[dot\]) ?| \. ", re.I), ".")]
_CUES = {"email": re.compile(r"mail|\b(?:contact|write|address)", re.I),
         "card": re.compile(r"\b(?:card|visa|credit|pay)", re.I),
         "phone": re.compile(r"phone|\b(?:call|tel|mobile|fax)\b", re.I)}
_OTHER = re.compile(r"\b(?:order|invoice|isbn|version|serial|part|item|date|page|ref|id|total|price)\b|[$€£#=/]$", re.I)
_DATE = re.compile(r"(?:19|20)[0-9]{2}([ ./-])[0-9]{2}\1[0-9]{2}(?![0-9])|[0-9]{2}([ ./-])[0-9]{2}\2(?:19|20)[0-9]{2}(?![0-9])")


def luhn(digits: str) -> bool:
    """Check digit of card numbers."""
    total = 0
    for k, c in enumerate(reversed(digits)):
        d = int(c) * (1 + k % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost non-overlapping addresses, found from their @ so that long runs cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and (text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-")):
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at)):
            yield start, m.end()
            done = m.end()
        at = text.find("@", max(at + 1, done))


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """Personal data in a fixed format, as (start, kind, end)."""
    spans = [(a, 0, b) for a, b in _emails(text)] if "@" in text else []
    for m in _IP.finditer(text):
        if all(int(p.lstrip("0")[:4] or 0) <= 255 for p in m[0].split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if 14 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            spans.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= len(_digits(m[0])) <= 15:
                spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def loose_spans(text: str) -> list[tuple[int, int, int]]:
    """Further candidates; many of them are no personal data."""
    out = [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if len(_digits(m[0])) <= 15] if "+" in text else []
    for kind, pattern in _LOOSE:
        if kind != "email" or _AT.search(text):
            out += [(m.start(), KINDS.index(kind), m.end()) for m in pattern.finditer(text)
                    if kind != "card" or luhn(_digits(m[0]))]
    return out


def with_holders(spans: set[tuple[int, int, int]], fixed: list[tuple[int, int, int]]
                 ) -> list[tuple[tuple[int, int, int], set[int]]]:
    """Each span, in order, with the kinds of the fixed spans that hold all of it."""
    of_kind = [[s for s in fixed if s[1] == k] for k in range(len(KINDS))]  # never overlap within a kind
    out = []
    for span in sorted(spans):
        last = [(rows, bisect_right(rows, span[0], key=itemgetter(0))) for rows in of_kind]
        out.append((span, {k for k, (rows, n) in enumerate(last) if n and rows[n - 1][2] >= span[2]}))
    return out


def context(text: str, span: tuple[int, int, int]) -> tuple[bool, bool]:
    """Whether the words before a candidate speak for it, and whether they speak for something else."""
    before = text[max(0, span[0] - 25):span[0]]
    cue = _CUES.get(KINDS[span[1]])
    return bool(cue and cue.search(before)), bool(_OTHER.search(before.rstrip(" :")))


def format_evidence(text: str, span: tuple[int, int, int], holders: set[int], numbers: list[str]) -> bool | None:
    """What the format of a loose candidate, or of the same number elsewhere, tells; None if it tells nothing.

    ``numbers`` are the digits of the phone numbers with a country code in the text.
    """
    a, kind, b = span
    if holders:
        return kind in holders
    if kind == 3:
        if _DATE.match(text, a):
            return False
        own = _digits(text[a:b]).lstrip("0")
        if len(own) > 6 and any(n.endswith(own) for n in numbers):
            return True
    return None


def speaks_against(text: str, span: tuple[int, int, int]) -> bool:
    """True for dates and for candidates that only words for something else stand before."""
    cue, other = context(text, span)
    return other and not cue or span[1] == 3 and bool(_DATE.match(text, span[0]))


def examples(text: str) -> list[tuple[tuple[int, int, int], bool, bool]]:
    """Candidates that some evidence judges: the span, whether it is personal data, and whether its format told.

    Phone numbers with a country code stand for their local part, which is a loose candidate itself.
    """
    fixed = fixed_spans(text)
    out = [(s, True, True) for s in fixed if s[1] != 3]
    numbers = [_digits(text[a:b]) for a, kind, b in fixed if kind == 3][:1000]
    for span, holders in with_holders(set(loose_spans(text)) - set(fixed), fixed):
        known = format_evidence(text, span, holders, numbers)
        cue, other = context(text, span)
        if known is not None or cue != other:
            out.append((span, cue if known is None else known, known is not None))
    return out


def describe(text: str, span: tuple[int, int, int], see_context: bool = True) -> list[float]:
    """Form and context of a candidate as numbers, the same for an address with @ and one that spells it out."""
    a, kind, b = span
    body, digits = text[a:b], _digits(text[a:b])
    for pattern, sign in _SPELLED if kind == 0 else ():
        body = pattern.sub(sign, body)
    groups = re.findall("[0-9]+", body)
    return [kind, len(body), len(digits), len(groups), max(map(len, groups), default=0),
            min(map(len, groups), default=0), body.count("-"), body.count(" "), body.count("."),
            body.count("("), len(set(digits)), max((int(g[:6]) for g in groups), default=0),
            text[a - 1:a].isalnum(), text[b:b + 1].isalnum(), *(context(text, span) if see_context else (-1, -1))]


class BoostedTrees:
    """Gradient-boosted regression trees for a yes-or-no target."""

    def __init__(self, x: np.ndarray, y: np.ndarray, trees: int = TREES, depth: int = DEPTH, rate: float = RATE):
        mean = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        self.start = float(np.log(mean / (1 - mean)))
        self.trees: list[dict[int, tuple[int, float] | float]] = []
        self.cuts = [np.unique(np.quantile(c, np.linspace(0, 1, 33)[1:-1])) for c in x.T]
        margin = np.full(len(y), self.start)
        for _ in range(trees):
            p = 1 / (1 + np.exp(-margin))
            tree: dict[int, tuple[int, float] | float] = {}
            self._grow(tree, 1, x, y - p, p * (1 - p), np.arange(len(y)), depth, rate)
            self.trees.append(tree)
            margin += self._leaf(tree, x)

    def _grow(self, tree, node, x, g, h, rows, depth, rate) -> None:
        whole, best = g[rows].sum() ** 2 / (h[rows].sum() + 1), (1e-6, None)
        for column, cuts in enumerate(self.cuts if depth else ()):
            place = np.searchsorted(cuts, x[rows, column])
            gs = np.bincount(place, g[rows], len(cuts) + 1).cumsum()
            hs = np.bincount(place, h[rows], len(cuts) + 1).cumsum()
            gain = gs ** 2 / (hs + 1) + (gs[-1] - gs) ** 2 / (hs[-1] - hs + 1) - whole
            if len(cuts) and gain[:-1].max() > best[0]:
                best = gain[:-1].max(), (column, float(cuts[gain[:-1].argmax()]))
        if best[1] is None:
            tree[node] = float(rate * g[rows].sum() / (h[rows].sum() + 1))
            return
        tree[node] = best[1]
        left = x[rows, best[1][0]] <= best[1][1]
        self._grow(tree, 2 * node, x, g, h, rows[left], depth - 1, rate)
        self._grow(tree, 2 * node + 1, x, g, h, rows[~left], depth - 1, rate)

    def _leaf(self, tree, x: np.ndarray) -> np.ndarray:
        out = np.zeros(len(x))
        todo = [(1, np.arange(len(x)))]
        while todo:
            node, rows = todo.pop()
            rule = tree[node]
            if isinstance(rule, float):
                out[rows] = rule
            else:
                left = x[rows, rule[0]] <= rule[1]
                todo += [(2 * node, rows[left]), (2 * node + 1, rows[~left])]
        return out

    def predict(self, x: np.ndarray) -> np.ndarray:
        margin = self.start + sum(self._leaf(t, x) for t in self.trees)
        return 1 / (1 + np.exp(-margin))


class SpanModel:
    """Trees and, for each kind, the threshold that keeps ``PRECISION`` on candidates set aside.

    One wrong candidate is always added to those set aside. So a kind of which
    they are too few to show that precision gets no threshold, and only its
    fixed formats are found.
    """

    def __init__(self, x: np.ndarray, y: np.ndarray):
        self.least = np.full(len(KINDS), np.inf)
        self.trees = None
        aside = np.arange(len(y)) % 4 == 0
        if not y[~aside].any():
            return
        self.trees = BoostedTrees(x[~aside], y[~aside])
        p, kinds, y = self.trees.predict(x[aside]), x[aside, 0], y[aside]
        for kind in range(len(KINDS)):
            score, good = p[kinds == kind], y[kinds == kind]
            order = np.argsort(-score, kind="stable")
            right = np.cumsum(good[order]) / np.arange(2, len(order) + 2)
            # Equal scores are accepted or refused together.
            last = np.append(np.diff(score[order]) != 0, True)[:len(order)]
            if len(enough := np.flatnonzero((right >= PRECISION) & last)):
                self.least[kind] = score[order[enough[-1]]]

    def select(self, text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        spans = [] if self.trees is None else [s for s in spans if not speaks_against(text, s)]
        if not spans:
            return []
        p = self.trees.predict(np.array([describe(text, s) for s in spans], float))
        return [s for s, v in zip(spans, p, strict=True) if v >= self.least[s[1]]]


def train(docs: DataFrame, text_col: str = "text", most: int = SAMPLE_ROWS) -> SpanModel:
    """Fit the model on at most ``most`` candidates of the corpus.

    There are no hand-made labels: ``examples`` tells what a candidate is from
    its surroundings, and those it cannot tell are left out.
    """
    @F.pandas_udf("array<array<double>>")
    def rows_of(texts: pd.Series) -> pd.Series:
        return pd.Series([[[*map(float, describe(t, s, told)), float(good)] for s, good, told in examples(t)]
                          for t in texts])

    texts = docs.select(F.col(text_col).alias("text")).filter(F.col("text").rlike("[0-9@]"))
    share = min(1.0, 3 * most / max(1, texts.count()))
    chosen = texts.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = (chosen.select(F.xxhash64("text").alias("h"), F.posexplode(rows_of("text")).alias("at", "x"))
            .orderBy(F.xxhash64("h", "at"), "x").limit(most).toPandas()["x"])
    if rows.empty:
        return SpanModel(np.zeros((0, 1)), np.zeros(0))
    table = np.array(rows.tolist(), float)
    return SpanModel(table[:, :-1], table[:, -1])


def find_personal_data(docs: DataFrame, text_col: str = "text", model: SpanModel | None = None) -> DataFrame:
    """Add ``pii_spans`` to ``docs``: start, kind, end and whether the format is fixed.

    ``kind`` is an index into ``KINDS``; positions are code points, the end is
    exclusive. Null and empty texts have no spans. An existing column
    ``pii_spans`` is replaced; other columns and repeated rows stay.
    """
    held = docs.sparkSession.sparkContext.broadcast(model or train(docs, text_col))

    @F.pandas_udf("array<struct<start:int,kind:int,end:int,fixed:boolean>>")
    def spans(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            text = text or ""
            fixed = fixed_spans(text)
            more = held.value.select(text, [s for s, kinds in with_holders(set(loose_spans(text)), fixed) if not kinds])
            out.append(sorted([(*s, True) for s in fixed] + [(*s, False) for s in more]))
        return pd.Series(out)

    return docs.withColumn("pii_spans", spans(F.col(text_col)))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by the name of its kind in brackets."""
    @F.pandas_udf("string")
    def cover(texts: pd.Series, found: pd.Series) -> pd.Series:
        out = []
        for text, marks in zip(texts, found, strict=True):
            parts, at = [], 0
            for s in marks if text else ():
                if s["end"] > at:
                    if s["start"] >= at:
                        parts += [text[at:s["start"]], f"[{KINDS[s['kind']]}]"]
                    at = s["end"]
            out.append("".join(parts) + text[at:] if text else text)
        return pd.Series(out)

    return cover(text, spans)


def _joined(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def personal_data_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts per kind in fixed formats, a digest of their spans, and all spans, one row per document."""
    found = find_personal_data(docs.select(F.col(id_col), F.col(text_col)), text_col)
    spans = F.col("pii_spans")
    fixed = F.filter(spans, lambda s: s["fixed"])

    def count(kind: int) -> Column:
        return F.size(F.filter(fixed, lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        F.col(id_col), *[count(k).alias(f"n_{name}") for k, name in enumerate(KINDS)],
        F.sha2(_joined(fixed), 256).alias("base_sha256"), _joined(spans).alias("spans"))
