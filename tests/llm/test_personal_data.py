"""Personal data against plain patterns, on texts made up for the tests."""

import random
import re

import numpy as np

from logtally.llm import personal_data as pd_

# Contact data invented for the tests.
CONTACTS = [
    "write to ann.b%c@mail.example.com_x@second.example or a@b", "@no.one x@y.z.w. q@-.- é@é.de",
    "from 192.0.2.1 and 300.1.1.1 and 0010.1.1.1.7, 1.2.3", "card 4111 1111 1111 1111 or 4111-1111-1111-1112",
    "call +49 (30) 5550-1234, +1 2 or +1 23456789012345678", "9" * 5000 + ".1.1.1 " + "a" * 30000,
    None, "", "+", "1", "a@b.c" * 4,
]


def _plain(text):
    """The strict kinds by patterns alone, without shortcuts."""
    out = [("email", *m.span()) for m in re.finditer(
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
            if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()][::-1]
        total = sum(d if n % 2 == 0 else sum(divmod(2 * d, 10)) for n, d in enumerate(digits))
        if 13 <= len(digits) <= 19 and total % 10 == 0:
            out.append(("card", *m.span()))
    return out + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
                  if 9 <= len(re.findall("[0-9]", m[0])) <= 15]


def test_strict_kinds_equal_plain_patterns():
    rng = random.Random(3)
    texts = ["".join(rng.choices("0123456789", k=3)) + "".join(rng.choices("0123456789.+-@ ()a_b", k=60))
             for _ in range(3000)]
    texts += ["".join(rng.choices("14 -", [5, 5, 1, 1], k=40)) for _ in range(1000)]
    for text in [t for t in CONTACTS if t and len(t) < 5000] + texts:
        assert pd_.base_spans(text) == _plain(text), text


def test_votes_tell_reliable_labelers():
    """One made-up labeler is right nine times in ten, the others guess."""
    rng, counts = np.random.default_rng(1), {}
    for real in rng.random(20_000) < 0.4:
        cast = [1 + (real == (rng.random() < p)) for p in (0.95, 0.9, 0.85, 0.5)]
        votes = int(np.dot(cast, pd_._PLACES))
        right = counts.setdefault(votes, [0, 0])
        right[0] += 1
        right[1] += real
    chances = pd_.vote_chances([("name", v, n) for v, (n, _) in counts.items()])
    for votes, (n, real) in counts.items():
        if n > 200:
            assert abs(chances["name", votes] - real / n) < 0.1


def test_personal_data(spark):
    people = [f"{lead} Maria Brown{i} at noon" for i, lead in enumerate(["Regards,"] * 30)]
    people = [re.sub(r"\d", "", p) for p in people]
    numbers = [f"order total {100 + i} 555 0199 in version {i}" for i in range(30)]
    texts = CONTACTS + people + numbers
    docs = spark.createDataFrame([(i, t, []) for i, t in enumerate(texts)],
                                 "doc_id long, text string, spans array<int>")
    got = {r["doc_id"]: [tuple(s) for s in r["spans"]]
           for r in pd_.personal_data(docs.repartition(3)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        if len(text or "") < 5000:
            assert [s for s in got[i] if s[0] in pd_.BASE_KINDS] == _plain(text or "")
    first = len(CONTACTS)
    assert all(got[first + i] == [("name", 9, 20)] for i in range(30))
    assert not any(got[first + 30 + i] for i in range(30))
    assert pd_.personal_data(docs.limit(0)).count() == 0
