"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from churnscope.llm import spelling
from tests.llm.rows import documents, odd_documents


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    same = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def brute_force(texts: list[str | None]) -> dict[str, tuple]:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(word for text in texts for word in re.findall("[A-Za-zÀ-ÿ]+", (text or "").translate(lower)))
    words = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    near = {word: [other for other in words if one_edit_apart(word, other)] for word in words}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-words[other], other), default=None)
        if best and words[best] >= 5 * words[word]:
            forms[word] = best
    result = {}
    for word, n in words.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        result[word] = (form, root, n, len(near[word]), words.get(form))
    return result


def test_variants_equal_brute_force(spark):
    """Made-up words, each with misspelt copies in steps of frequency, so that forms lead on to other forms."""
    rng = random.Random(2)
    texts = []
    for _ in range(40):
        word = "".join(rng.choice("abcéÉßxyZ") for _ in range(rng.randrange(5, 12)))
        for n in (700, 130, 25, 5, 5, 4):
            texts += [f"{word}, " * n]
            at = rng.randrange(len(word) + 1)
            word = word[:at] + rng.choice(["", "a", "ü"]) + word[at + rng.randrange(2) :]
    found = {row.word: tuple(row)[1:] for row in spelling.spelling_variants(documents(spark, texts)).collect()}
    expected = brute_force(texts)
    assert found == expected
    assert any(form and root != form for form, root, *_ in expected.values())


def test_long_words_and_odd_rows(spark):
    long = "y" * 3000
    texts = [long] * 30 + [long + "x"] * 5
    found = {len(row.word): (row.n, row.n_near, row.form_n) for row in spelling.spelling_variants(documents(spark, texts)).collect()}
    assert found == {3000: (30, 1, None), 3001: (5, 1, 30)}
    odd = spelling.spelling_variants(odd_documents(spark), min_letters=4, min_count=4).collect()
    assert [(row.word, row.n, row.root) for row in odd if row.word == "word"] == [("word", 30_000, "word")]
    assert spelling.spelling_variants(documents(spark, []).limit(0)).count() == 0
