"""Find personal data: strict patterns, and boosted trees for looser writings.

Strict patterns with their checks always count. Generators with high recall also propose
everything that resembles an address or a number, and proposals may overlap. Boosted trees judge
each by its format and context; a proposal counts if it passes the threshold of its kind,
which is set on examples that the trees have not seen.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from starmart.llm.batches import text_slices
from starmart.llm.boosting import Trees, fit_trees
from starmart.session import stored
from starmart.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")
#: Loose writings: "name (at) site (dot) org", "10[.]0[.]0[.]1", numbers in groups.
LOOSE_EMAIL = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}(?: ?[(\[]at[)\]] ?| at |@)[A-Za-z0-9-]+(?:(?: ?[(\[]dot[)\]] ?| dot |\.)[A-Za-z0-9-]+)+")
LOOSE_IP = re.compile(r"(?<![0-9])[0-9]{1,3}(?: ?\[?[.,]\]? ?[0-9]{1,3}){3}(?![0-9])")
LOOSE_NUMBER = re.compile(r"(?<![0-9])[+(]?[0-9](?:[ ()./-]{0,2}[0-9]){6,18}(?![0-9])")
CONTACT = re.compile(r"(?i)\b(phone|tel|call|mobile|fax|card|visa|mail|contact|reach|ip|host|server)\b")
#: A date, year first or last, as proposals of numbers may begin.
DATE = re.compile(r"(?:(?:19|20)[0-9]{2}([-/.])(?:0?[1-9]|1[0-2])\1(?:0?[1-9]|[12][0-9]|3[01])|(?:0?[1-9]|[12][0-9]|3[01])([-/.])(?:0?[1-9]|[12][0-9]|3[01])\2(?:19|20)[0-9]{2})(?![0-9])")
#: Share of correct proposals that a threshold must reach, and steps in a unit of log odds at which it may lie.
LEAST_PRECISION = 0.995
ODDS_STEPS = 1000


def luhn(digits: str) -> bool:
    """The check digit rule of payment cards."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind number, start, end) of leftmost non-overlapping matches per kind that pass their checks."""
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        match = DOMAIN.match(text, at) if start < at else None
        if match:
            found.append((0, start, match.end()))
            free = match.end()
        at = text.find("@", max(at + 1, free))
    if DIGIT.search(text):
        found += [(1, m.start(), m.end()) for m in IP.finditer(text) if all(len(p) < 4 and int(p or 0) < 256 for p in (part.lstrip("0") for part in m[0].split(".")))]
        for m in CARD.finditer(text):
            if m.end() - m.start() >= 13:
                digits = re.sub("[^0-9]", "", m[0])
                if 13 <= len(digits) <= 19 and luhn(digits):
                    found.append((2, m.start(), m.end()))
        found += [(3, m.start(), m.end()) for m in PHONE.finditer(text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return found


def proposals(text: str) -> list[tuple[int, int, int]]:
    """Everything that may be personal data; a long number is proposed as a card and as a phone."""
    found = []
    if "@" in text or " dot " in text or "dot)" in text or "dot]" in text or "at)" in text or "at]" in text:
        found += [(0, m.start(), m.end()) for m in LOOSE_EMAIL.finditer(text)]
    if DIGIT.search(text):
        found += [(1, m.start(), m.end()) for m in LOOSE_IP.finditer(text)]
        for m in LOOSE_NUMBER.finditer(text):
            digits = len(re.sub("[^0-9]", "", m[0]))
            found += [(2, m.start(), m.end())] * (digits >= 13) + [(3, m.start(), m.end())] * (digits <= 15)
    return found


def features(text: str, kind: int, start: int, end: int) -> list[float]:
    """Format of a proposal, and what stands around it."""
    span, before, after = text[start:end], text[max(0, start - 24) : start], text[end : end + 1]
    groups = re.findall("[0-9]+", span)
    sizes = [len(g) for g in groups] or [0]
    digits = "".join(groups)
    return [
        kind, len(span), len(digits), len(groups), max(sizes), min(sizes), sizes[0], sizes[-1],
        max(map(int, groups)) if groups and max(sizes) < 10 else -1,
        span.count("."), span.count(" "), span.count("-"), span.count("/"), "(" in span, span[:1] == "+", "@" in span,
        len(digits) > 1 and luhn(digits), before[-1:].isalnum(), after.isalnum(), before[-1:] in "\"'=:#", after in "\"'#%",
        CONTACT.search(before) is not None,
    ]


def meets(spans: list[tuple[int, int]], start: int, end: int) -> bool:
    """Whether one of some sorted spans, none of which overlap, shares a character with start to end."""
    before = bisect_left(spans, (end,))
    return before > 0 and spans[before - 1][1] > start


def spans_by_kind(spans: list[tuple[int, int, int]]) -> list[list[tuple[int, int]]]:
    """Start and end of the strict matches of each kind, in order."""
    found: list[list[tuple[int, int]]] = [[] for _ in KINDS]
    for kind, start, end in spans:
        found[kind].append((start, end))
    return found


def known_truth(text: str, proposal: tuple[int, int, int], strict: list[list[tuple[int, int]]]) -> int | None:
    """1 for personal data of the proposed kind, 0 if a check proves that it is none, None if nobody can tell."""
    kind, start, end = proposal
    met = {k for k, spans in enumerate(strict) if meets(spans, start, end)}
    if met:
        return int(kind in met)
    span = text[start:end]
    groups = re.findall("[0-9]+", span)
    wrong = (
        kind == 0 and not re.search("[A-Za-z]{2,}$", span),
        kind == 1 and any(int(g) > 255 for g in groups),
        kind == 2 and not luhn("".join(groups)),
        kind == 3 and DATE.match(span) is not None,
    )
    return 0 if any(wrong) else None


def other_writings(kind: int, span: str) -> list[tuple[int, str]]:
    """Examples made for training: (1, the same datum written loosely) and (0, a like string that is none)."""
    digits = re.sub("[^0-9]", "", span)
    if kind == 0:
        name, _, site = span.partition("@")
        letters = re.sub("[^A-Za-z]", "", name) or name
        short = re.sub("[0-9]", "", ".".join(site.split(".")[-2:]))
        made = []
        for n in (name, re.sub("[._%+-]", "", name) or name, letters):  # so that dots and digits in names and sites tell nothing
            for d in (site, short):
                made += [(1, f"{n} (at) {d.replace('.', ' (dot) ')}"), (1, f"{n} at {d.replace('.', ' dot ')}"), (0, f"{n[:3]} at {d.split('.')[0]}.{n[-2:]}")]
        return made
    if kind == 1:
        return [(1, span.replace(".", "[.]")), (0, span.replace(".", ", ")), (0, f"{span}{digits[:2]}")]
    if kind == 2:
        other = digits[:-1] + str((int(digits[-1]) + 1) % 10)
        return [(1, "/".join(re.findall("[0-9]{1,4}", digits))), (0, other), (0, " ".join(re.findall("[0-9]{1,3}", other)))]
    own = digits[-10:]
    date = f"20{digits[-2:]}-0{int(digits[-3]) % 9 + 1}-1{digits[-4]}"
    return [(1, f"({own[:3]}) {own[3:6]}-{own[6:]}"), (1, f"{own[:3]}-{own[3:6]}-{own[6:]}"), (0, date), (0, f"{date} {digits[-2:]}"), (0, f"{own[:1]} {own[1:4]} {own[4:7]}"), (0, own)]


def fit_redactor(documents: DataFrame) -> tuple[Trees, list[float]]:
    """Trees, and a threshold for each kind, from all texts.

    Proposals that meet a strict match are examples of personal data, those that fail a check are examples
    of other text. The rest may be loose writings, so they teach nothing. Each strict match is also rewritten,
    so that the trees see loose writings. A fifth of the examples sets the thresholds.
    """

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for texts in (part for batch in batches for _, part in text_slices(batch["text"])):
            rows = []
            for text in texts:
                strict = strict_spans(text)
                known = spans_by_kind(strict)
                part = zlib.crc32(text.encode("utf-8", "replace")) % 5
                for proposal in proposals(text):
                    truth = known_truth(text, proposal, known)
                    if truth is not None:
                        rows.append((part, proposal[0], truth, features(text, *proposal)))
                for kind, start, end in strict:
                    for label, writing in other_writings(kind, text[start:end]):
                        before = text[max(0, start - 24) : start]
                        made = before + writing + text[end : end + 8]
                        near = [p for p in proposals(made) if p[1] < len(before) + len(writing) and p[2] > len(before)]
                        rows += [(part, k, int(label and k == kind), features(made, k, s, e)) for k, s, e in near]
            yield pd.DataFrame(rows, columns=["part", "kind", "label", "features"])

    texts = documents.where(F.col("text").isNotNull()).select("text")
    made = stored(texts.mapInPandas(examples, "part int, kind int, label int, features array<double>"), "personal-data-examples")
    trees = fit_trees(made.where("part > 0"))
    return trees, least_odds(made.where("part = 0"), trees)


def least_odds(unseen: DataFrame, trees: Trees) -> list[float]:
    """For each kind the lowest log odds from which on enough examples are right; infinite if there are none.

    Examples are counted by steps of their odds, so the table that is ranked stays small.
    """
    parts: dict[str, np.ndarray | float] = trees.__dict__
    judge: Callable = Trees.log_odds

    @pandas_udf("double")
    def odds(features: pd.Series) -> pd.Series:
        from types import SimpleNamespace

        return pd.Series(judge(SimpleNamespace(**parts), np.stack(features)) if len(features) else [], dtype=float)

    judged = unseen.select("kind", "label", odds("features").alias("odds"))
    steps = judged.groupBy("kind", F.floor(F.col("odds") * ODDS_STEPS).alias("step")).agg(F.count("*").alias("n"), F.sum("label").alias("right"), F.min("odds").alias("odds"))
    ranked = steps.toPandas().sort_values("step", ascending=False)
    thresholds = []
    for kind in range(len(KINDS)):
        own = ranked[ranked["kind"] == kind]
        enough = own["odds"][own["right"].cumsum() / own["n"].cumsum() >= LEAST_PRECISION]
        thresholds.append(float(enough.min()) if len(enough) else float("inf"))
    return thresholds


def personal_data(text: Column, trees: Trees, thresholds: list[float]) -> Column:
    """Spans of a whole text (null: none) as array of kind, start, end and ``strict``, by kind, then start.

    Of overlapping proposals the likeliest counts; those that meet a strict match add nothing.
    """
    parts: dict[str, np.ndarray | float] = trees.__dict__
    judge: Callable = Trees.log_odds

    @pandas_udf("array<struct<kind:int,start:int,end:int,strict:boolean>>")
    def find(texts: pd.Series) -> pd.Series:
        from types import SimpleNamespace

        spans, rows, where, taken = [], [], [], [[] for _ in texts]
        for k, text in enumerate(texts):
            text = text if isinstance(text, str) else ""
            strict = strict_spans(text)
            spans.append([(*s, True) for s in strict])
            known = spans_by_kind(strict)
            for kind, start, end in proposals(text):
                if not any(meets(own, start, end) for own in known):
                    rows.append(features(text, kind, start, end))
                    where.append((k, kind, start, end))
        odds = judge(SimpleNamespace(**parts), np.array(rows, float)) if rows else np.empty(0)
        for i in np.argsort(-odds, kind="stable").tolist():
            k, kind, start, end = where[i]
            if odds[i] >= thresholds[kind] and not meets(taken[k], start, end):
                insort(taken[k], (start, end))
                spans[k].append((kind, start, end, False))
        return pd.Series([[{"kind": a, "start": b, "end": c, "strict": d} for a, b, c, d in sorted(s)] for s in spans], dtype=object)

    return find(text)


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data of every document: strict matches counted by kind, their digest, and all spans."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = documents.select("doc_id", personal_data(F.col("text"), *fit_redactor(documents)).alias("found"))
    names = F.array(*map(F.lit, KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    strict = found.select("doc_id", "found", F.filter("found", lambda s: s["strict"]).alias("strict"))
    counts = [(F.size("strict") - F.size(F.array_remove("strict.kind", i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(KINDS)]
    return strict.select("doc_id", *counts, F.sha2(listed(F.col("strict")), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
