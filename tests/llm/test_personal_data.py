"""Personal data against plain patterns, and what the random field adds. All names, addresses and numbers are made up."""

from __future__ import annotations

import random
import re

import pytest

from churnscope.llm import personal_data
from tests.llm.rows import odd_documents

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_findings(text: str) -> list[tuple[int, int, str]]:
    found = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            good = {
                "email": True,
                "ip": kind == "ip" and all(int(part) <= 255 for part in match[0].split(".")),
                "card": 14 <= len(digits) <= 19 and luhn(digits),
                "phone": 10 <= len(digits) <= 15,
            }[kind]
            if good:
                found.append((match.start(), list(PATTERNS).index(kind), match.end()))
    return [(start, end, list(PATTERNS)[kind]) for start, kind, end in sorted(found)]


def card(rng) -> str:
    digits = "4" + "".join(rng.choice("0123456789") for _ in range(14))
    return next(digits + last for last in "0123456789" if luhn(digits + last))


@pytest.mark.parametrize("alphabet", ["a.@-", "01.", "0 -9", "+1 ().-", "a1@.+ -(é"])
def test_patterns_find_what_plain_ones_find(alphabet):
    rng = random.Random(alphabet)
    for _ in range(5000):
        text = "".join(rng.choice(alphabet) for _ in range(rng.randrange(40)))
        found = [(span.start, span.end, personal_data.KINDS[span.kind]) for span in personal_data.pattern_spans(text)[0]]
        assert found == plain_findings(text), text


def test_long_words_are_read_once():
    for text in ("a" * 2_000_000, "1" * 2_000_000, "@" * 500_000, "1." * 500_000, "+" * 500_000, "a@" * 300_000):
        personal_data.pattern_spans(text)


@pytest.fixture(scope="module")
def found(spark):
    """Numbers in plain form in most documents; in the last ones they touch others or are repeated without their country."""
    rng = random.Random(9)
    texts = []
    for i in range(400):
        kind = i % 4
        value = [
            f"person{i}@mail.example.com",
            f"10.{i % 250}.3.{rng.randrange(250)}",
            card(rng),
            f"+1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}",
        ][kind]
        texts.append(f"please note {value} for later, item {rng.randrange(1000)} of {rng.randrange(30)}")
    one, two = card(rng), card(rng)
    while luhn(one + two) and len(one + two) <= 19:
        two = card(rng)
    texts += [f"paid with {one} today. Both {two} {one} are listed", "call +1 (212) 555-1234 by day and (212) 555-1234 at night", "only 17 words and 3 numbers"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return texts, {row.doc_id: row.spans for row in personal_data.personal_data(docs).collect()}


def test_pattern_findings_stay(found):
    texts, spans = found
    for doc_id, text in enumerate(texts):
        assert [(s.start, s.end, s.kind) for s in spans[doc_id] if s.by_pattern] == plain_findings(text)


def test_field_adds_what_patterns_miss_and_leaves_other_numbers(found):
    texts, spans = found
    added = {i: [(s.kind, texts[i][s.start : s.end]) for s in spans[i] if not s.by_pattern] for i in range(len(texts))}
    both = re.findall("[0-9]{16}", texts[400])[1:]
    assert added[400] == [("card", number) for number in both]
    assert added[401] == [("phone", "(212) 555-1234")]
    assert not any(added[i] for i in range(len(texts)) if i not in (400, 401))


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = personal_data.span_digests(personal_data.personal_data(docs)).collect()
    assert len(rows) == docs.count()
    assert {tuple(row)[1:5] for row in rows} == {(0, 0, 0, 0)} and {row.spans for row in rows} == {""}
    assert personal_data.personal_data(docs.limit(0)).count() == 0
