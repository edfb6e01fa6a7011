"""Personal data in texts, found by labelers that need no hand-labelled spans.

Four kinds have a strict form and always count: e-mail addresses, IP addresses, card
numbers and international phone numbers.  Other spans are only candidates: local phone
numbers, identity and account numbers, names, street addresses and dates of birth.
Labelers vote on every span for or against, or abstain: by its form, by word lists, by
the words before it and by its surroundings.  How far each labeler can be trusted is
estimated by expectation-maximisation over the counts of all vote patterns.  The
resulting probabilities train a small classifier on the spans' own shape and context,
which decides on each candidate.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.tables import hex_sha256, read, stored
from logtally.llm.words import text_batches

BASE_KINDS = ["email", "ip", "card", "phone"]
ADDED_KINDS = ["local_phone", "identity", "account", "name", "address", "birth_date"]
KINDS = BASE_KINDS + ADDED_KINDS

#: Bound of the sample that the span classifier is trained on; votes are counted over all.
TRAINING_SPANS = 50_000
FEATURES = 1 << 14
#: Characters before and after a span that labelers and classifier read.
AROUND = 40

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Patterns that start with a set of characters are found fastest, so the look back at
# what stands before the first character comes after it.  A number that failed from its
# start cannot match from its middle.
_IP = re.compile(r"[0-9](?<![0-9].)[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Common given names, titles and kinds of streets, as word lists of the labelers.
GIVEN_NAMES = frozenset(
    "Alice Ana Andrea Anna Antonio Carlos Charles Claire Daniel David Elena Emily Emma Eva Fatima "
    "Francesca George Hans Helen Ivan James Jan Jean John Jose Juan Julia Karl Laura Lena Louis "
    "Lucas Lucy Luis Marco Maria Marie Mark Martin Mary Michael Mohammed Nina Olga Oliver Pablo "
    "Paul Pedro Peter Pierre Robert Sarah Sofia Stefan Susan Thomas Victor William".split())
TITLES = "Dr Frau Herr Madame Miss Monsieur Mr Mrs Ms Prof Señor Señora".split()
NAME_STARTS = GIVEN_NAMES | set(TITLES)
STREETS = "Avenue Boulevard Court Drive Lane Road Square Street".split()

_CANDIDATES = {
    "local_phone": re.compile(r"[(0-9](?<![\w+.-].)(?:(?<=\()[0-9]{2,5}\) ?|(?<=[0-9])[0-9]{1,4}[ .-])"
                              r"[0-9]{3,4}[ .-][0-9]{3,5}(?![\w-])"),
    "identity": re.compile(r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])"),
    "account": re.compile(r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"),
    "name": re.compile(r"[A-Z](?<!\w.)[a-zà-ÿ]*\.?(?: [A-Z][a-zà-ÿ]+){1,3}"),
    "address": re.compile(rf"[0-9](?<!\w.)[0-9]{{0,4}} (?:[A-Z][a-zà-ÿ]+ ){{1,3}}(?:{'|'.join(STREETS)})\b"),
    "birth_date": re.compile(r"[0-9](?<![\w./-].)(?:[0-9]?[./-][0-9]{1,2}[./-][0-9]{4}"
                             r"|[0-9]{3}-[0-9]{2}-[0-9]{2})(?![\w/-])"),
}
# Words before a span that speak for its kind, or against any personal data.
_FOR = {
    "local_phone": r"phone|call|tel|mobile|fax|contact",
    "identity": r"ssn|social|identity|passport|tax",
    "account": r"iban|account|bank|transfer",
    "name": r"name|dear|regards|signed|contact|author",
    "address": r"address|live[sd]?|reside|home|ship|deliver",
    "birth_date": r"born|birth|dob",
    "email": r"mail|contact|write|reach",
    "ip": r"\bip\b|address|client|host|login",
    "card": r"card|visa|credit|payment|paid",
    "phone": r"phone|call|tel|mobile|fax|contact",
}
_FOR = {kind: re.compile(words, re.IGNORECASE) for kind, words in _FOR.items()}
_AGAINST = re.compile(r"version|isbn|page|order|total|invoice|chapter|figure|released|example|code",
                      re.IGNORECASE)
LABELERS = ["form", "word_list", "context", "surroundings"]
#: A vote is 0 (abstains), 1 (against) or 2 (for); a span's votes are one number in base 3.
_PLACES = 3 ** np.arange(len(LABELERS))


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses by their ``@``, so that long runs of letters are read once."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        last = domain.end() if domain else at + 1
        if domain:
            yield start, last
        at = text.find("@", last)


def passes_luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """E-mail and IP addresses, card and phone numbers, by kind and then place."""
    found = [("email", *span) for span in _emails(text)]
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
    return found


def _form_vote(kind: str, span: str) -> int:
    """By the span's own form: checksums, ranges of numbers, and digits that all agree."""
    digits = re.sub(r"[^0-9]", "", span)
    if kind == "account":
        turned = re.sub(r"\s", "", span)
        turned = turned[4:] + turned[:4]
        return 2 if int("".join(str(int(c, 36)) for c in turned)) % 97 == 1 else 1
    if kind == "identity":
        return 1 if digits[:3] in ("000", "666") or digits[0] == "9" or "00" == digits[3:5] else 2
    if kind == "local_phone":
        return 2 if 9 <= len(digits) <= 12 and len(set(digits)) > 3 else 1
    if kind == "birth_date":
        year = int(re.search(r"[0-9]{4}", span)[0])
        return 0 if 1900 <= year <= 2020 else 1
    return 2 if kind in BASE_KINDS else 0


def votes(kind: str, text: str, start: int, end: int, near: bool) -> int:
    """All labelers' votes on a span as one number; ``near``: strict spans are close by."""
    span, before = text[start:end], text[max(start - AROUND, 0):start]
    words = set(re.findall(r"\w+", span))
    listed = words & GIVEN_NAMES if kind == "name" else words & set(STREETS)
    context = 2 if _FOR[kind].search(before) else 1 if _AGAINST.search(before) else 0
    cast = (_form_vote(kind, span), 2 if listed else 1 if kind == "name" else 0, context,
            2 if near else 0)
    return int(np.dot(cast, _PLACES))


def features(kind: str, text: str, start: int, end: int) -> list[int]:
    """Hashed features of a span: its kind, shape, and the words next to it."""
    span = text[start:end]
    shape = re.sub(r"[0-9]", "9", re.sub(r"[^\W\d_]", lambda m: "A" if m[0].isupper() else "a", span))
    before = re.findall(r"\w+", text[max(start - AROUND, 0):start].lower())[-3:]
    after = re.findall(r"\w+", text[end:end + AROUND].lower())[:2]
    named = [f"k {kind}", f"s {kind} {shape[:24]}", *(f"b {w}" for w in before),
             *(f"a {w}" for w in after), *(f"w {w}" for w in re.findall(r"[^\W\d]+", span))]
    return sorted({zlib.crc32(n.encode("utf-8", "surrogatepass")) % FEATURES for n in named})


def candidates(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans that may be personal data, by looser forms."""
    for kind, pattern in _CANDIDATES.items():
        for m in pattern.finditer(text):
            start, end = m.span()
            if kind == "name":
                # A name starts at the first title or given name of the capitalised words.
                first = next((w.start() for w in re.finditer(r"\S+", m[0])
                              if w[0].rstrip(".") in NAME_STARTS), None)
                if first is None or " " not in m[0][first:]:
                    continue
                start += first
            yield kind, start, end


_SPAN = "kind: string, start: int, end: int, votes: int"
_FOUND = f"base array<struct<{_SPAN}>>, more array<struct<{_SPAN}, features: array<int>>>"


def _find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in text_batches(batches):
        base, more = [], []
        for text in batch["text"]:
            text = text if isinstance(text, str) else ""
            strict = base_spans(text)
            order = np.array(sorted(s[1:] for s in strict), np.int64).reshape(-1, 2)
            starts, reach = order[:, 0], np.maximum.accumulate(order[:, 1])

            def cast(kind: str, start: int, end: int, own: int) -> dict:
                low, high = np.searchsorted(starts, [start - 4 * AROUND, end + 4 * AROUND])
                return dict(kind=kind, start=start, end=end,
                            votes=votes(kind, text, start, end, high - low > own))

            base.append([cast(*span, 1) for span in strict])
            more.append([])
            for kind, start, end in candidates(text):
                before = np.searchsorted(starts, end)
                if not before or reach[before - 1] <= start:
                    more[-1].append(cast(kind, start, end, 0)
                                    | {"features": features(kind, text, start, end)})
        yield pd.DataFrame({"doc_id": batch["doc_id"].to_numpy(), "base": base, "more": more})


def vote_chances(patterns: list[tuple[str, int, int]], rounds: int = 200) -> dict[tuple[str, int], float]:
    """Chance of personal data for each kind and vote pattern, from ``(kind, votes, count)``.

    Expectation-maximisation: each labeler's votes are taken to depend only on whether a
    span is personal data.  The strict kinds are known to be; the others start from the
    balance of their votes.
    """
    kinds = np.array([KINDS.index(k) for k, _, _ in patterns], np.int64)
    cast = np.array([v for _, v, _ in patterns], np.int64)[:, None] // _PLACES % 3
    count = np.array([n for _, _, n in patterns], float)
    known = kinds < len(BASE_KINDS)
    chance = np.where(known, 1, 1 / (1 + np.exp(-2.0 * ((cast == 2).sum(1) - (cast == 1).sum(1)))))
    for _ in range(rounds):
        odds = np.zeros(len(count))
        for side, weight in ((1, count * chance), (-1, count * (1 - chance))):
            share = np.bincount(kinds, weight, len(KINDS)) + 1
            odds += side * np.log(share[kinds])
            for labeler in range(len(LABELERS)):
                # A vote held by few says little: every vote counts once from the start.
                seen = np.bincount(cast[:, labeler], weight, 3) + 1
                spoke = cast[:, labeler] > 0
                odds += side * np.where(spoke, np.log(seen / seen[1:].sum())[cast[:, labeler]], 0)
        chance = np.where(known, 1, 1 / (1 + np.exp(-np.clip(odds, -30, 30))))
    return {(k, v): float(c) for (k, v, _), c in zip(patterns, chance)}


def train(spans: list[tuple[list[int], float]], rounds: int = 300) -> np.ndarray:
    """Weights of the features, by logistic regression on chances."""
    weights = np.zeros(FEATURES)
    if spans:
        size = np.array([len(f) for f, _ in spans])
        row, column = np.repeat(np.arange(len(spans)), size), np.concatenate([f for f, _ in spans])
        target = np.array([c for _, c in spans])
        often = np.bincount(column, minlength=FEATURES) + 1
        for _ in range(rounds):
            guess = 1 / (1 + np.exp(-np.bincount(row, weights[column], len(spans))))
            step = np.bincount(column, (target - guess)[row], FEATURES) - 0.01 * weights
            weights += step / often
    return weights


def _decide(weights: np.ndarray, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        spans = []
        for base, more in zip(batch["base"], batch["more"]):
            chosen = [*base, *(s for s in more if weights[s["features"]].sum() > 0)]
            chosen.sort(key=lambda s: (KINDS.index(s["kind"]), s["start"]))
            spans.append([{n: s[n] for n in ("kind", "start", "end")} for s in chosen])
        yield pd.DataFrame({"doc_id": batch["doc_id"].to_numpy(), "spans": spans})


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of each text: ``doc_id, spans``.

    A span has its ``kind``, ``start`` and ``end`` in code points, end exclusive; spans are
    in the order of :data:`KINDS`, then by start.  Those of one kind do not overlap.
    Strict kinds always count; others only where no strict span is.  One row for each row
    of ``docs``, repeated rows and ids included; a missing text has no spans.  Other
    columns are left out.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = stored(docs.select("doc_id", "text").mapInPandas(
        _find, f"doc_id {id_type}, {_FOUND}"), "personal-spans")
    every = found.select("doc_id", F.explode(F.concat("base", F.transform("more", lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
        s["votes"].alias("votes"))))).alias("s"))
    # At most kinds times vote patterns come to the driver, and a bounded sample of spans.
    chances = vote_chances([tuple(r) for r in every.groupBy("s.kind", "s.votes").count().collect()])
    sample = (found.select("doc_id", F.explode("more").alias("s"))
              .orderBy(F.xxhash64("doc_id", "s.start", "s.kind"), "doc_id", "s.start", "s.kind")
              .limit(TRAINING_SPANS).select("s.kind", "s.votes", "s.features").collect())
    weights = train([(features, chances[kind, cast]) for kind, cast, features in sample])
    return found.mapInPandas(partial(_decide, weights),
                             f"doc_id {id_type}, spans array<struct<kind: string, start: int, end: int>>")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of the personal data in all documents."""
    base = F.filter("spans", lambda s: s["kind"].isin(BASE_KINDS))
    kinds = F.col("spans.kind")
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, kind))).cast("long")
              .alias(f"n_{kind}") for kind in BASE_KINDS]
    return personal_data(read(spark, data_dir, "documents")).select(
        "doc_id", *counts, hex_sha256(_listed(base)).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"))
