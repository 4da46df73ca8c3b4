"""Exact and near duplicates and boilerplate lines against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import xxhash

from churnscope.llm import exact_dedup, line_dedup, simhash
from churnscope.llm.frames import stored
from churnscope.operators import components
from tests.llm.rows import documents


def test_exact_duplicates_keep_the_longest_then_first(spark):
    texts = ["a b", "ab", "a  b", "a\tb ", "ab ", "", None, " ", "ab", "c"]
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[re.sub("[\x20\x09-\x0d]", "", text or "")].append((-len(text or ""), i))
    expected = {
        i: (min(group)[1], len(group), i == min(group)[1], hashlib.sha256(content.encode()).hexdigest())
        for content, group in groups.items()
        for _, i in group
    }
    found = exact_dedup.exact_duplicates(documents(spark, texts)).collect()
    assert {row.doc_id: tuple(row)[1:] for row in found} == expected


def _fingerprint(text: str) -> int:
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))


def test_fingerprints_follow_their_definition():
    for text in ("", " \n", "One", "one two THREE", "É é e É\x0bé e", "a b c d e f g a b c d e", "x y z"):
        assert simhash.fingerprint(text, 4) == _fingerprint(text)
    assert simhash.fingerprint(None, 4) == 0


def test_trie_join_links_what_brute_force_links():
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(8)]
    prints = {0, 2**64 - 1}
    for centre in centres:
        for _ in range(40):
            centre ^= sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
            prints.add(centre)
    prints = np.array(sorted(prints), dtype=np.uint64)
    labels = simhash.trie_links(np.zeros(len(prints), dtype=int), prints, 4)
    expected = list(range(len(prints)))
    for i in range(len(prints)):
        for j in np.flatnonzero(np.bitwise_count(prints ^ prints[i]) <= 4).tolist():
            old, new = max(expected[i], expected[j]), min(expected[i], expected[j])
            expected = [new if label == old else label for label in expected]
    assert labels.tolist() == expected


def test_near_duplicates_are_linked_across_blocks(spark):
    """Chains of fingerprints whose neighbours differ in four bits spread over all blocks."""
    steps = [0, 0x8000080000080001, 0x8100080010080101, 0xFFFF]
    distinct = spark.createDataFrame([(x - 2**64 if x >> 63 else x,) for x in steps], "fingerprint long")
    links = components.connected_components(simhash.linked_fingerprints(distinct, 4)).collect()
    assert len(links) == 2 and len({row.root for row in links}) == 1


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(i, 7) for i in range(8, 60)] + [(5, 5)]
    found = components.connected_components(spark.createDataFrame(links, "node long, other long")).collect()
    expected = {i: 100 for i in range(101, 161)} | {i: 7 for i in range(8, 60)}
    assert {row.node: row.root for row in found} == expected


def test_lines_are_judged_by_their_own_site(spark):
    pages = [f"menu\nstory {i}\n\nmenu \nend" for i in range(10)]
    mixed = documents(spark, pages).union(documents(spark, ["menu\nother"] + [f"page {i}" for i in range(30)], "site-b"))
    found = line_dedup.boilerplate_lines(mixed, ratio=0.5, min_pages=3).collect()
    assert {(row.host, row.line, row.pages, row.host_pages) for row in found} == {
        ("site-a", "menu", 10, 10),
        ("site-a", "end", 10, 10),
    }
    cleaned = line_dedup.without_boilerplate(mixed, ratio=0.5, min_pages=3, dropped_column="dropped").collect()
    texts = {(row.source, row.doc_id): (row.text, row.dropped) for row in cleaned}
    assert texts["site-a", 4] == ("story 4\n", 3)
    assert texts["site-b", 0] == ("menu\nother", 0)


def test_copies_of_a_page_are_not_boilerplate(spark):
    """A story stored fifty times keeps its lines; a menu on ten different pages goes."""
    pages = ["menu\na story\nits end"] * 50 + [f"menu\nstory {i}" for i in range(9)]
    found = line_dedup.boilerplate_lines(documents(spark, pages), ratio=0.2, min_pages=2).collect()
    assert [(row.line, row.pages, row.host_pages) for row in found] == [("menu", 10, 10)]


def test_near_copies_of_a_page_are_not_boilerplate(spark):
    """A third of the site is one story with another date each time; its lines stay, and the menu of all pages goes."""
    story = [" ".join(f"word{line}x{i}" for i in range(40)) for line in range(20)]
    copies = ["\n".join(["menu", *story, f"printed on day {day}"]) for day in range(10)]
    others = [f"menu\n{' '.join(f'other{page}x{i}' for i in range(30))}" for page in range(20)]
    docs = documents(spark, copies + others)
    found = line_dedup.boilerplate_lines(docs).collect()
    assert [(row.line, row.pages, row.host_pages) for row in found] == [("menu", 21, 21)]
    texts = {row.doc_id: row.text for row in line_dedup.without_boilerplate(docs).collect()}
    assert texts[3] == "\n".join([*story, "printed on day 3"])


def test_pages_with_a_long_menu_are_different_pages(spark):
    """400 pages with a menu of 600 words and 15 words of their own, among 400 others: the menu goes, no page is lost."""
    rng = random.Random(8)
    menu = [" ".join(f"entry{line}x{i}" for i in range(10)) for line in range(60)]

    def own(n):
        return " ".join(f"word{rng.randrange(300)}" for _ in range(n))

    pages = ["\n".join([*menu, own(15)]) for _ in range(400)]
    docs = documents(spark, pages + [own(80) for _ in range(400)])
    cleaned = stored(line_dedup.without_boilerplate(docs, dropped_column="dropped"), "cleaned")
    assert {(row.doc_id < 400, row.dropped) for row in cleaned.collect()} == {(True, 60), (False, 0)}
    assert simhash.one_per_component(cleaned).count() == 800


def test_copies_with_a_word_changed_inside_a_line_are_one_page(spark):
    """A third of the site is one story, each time with another word in one of its long lines."""
    story = [[f"word{line}x{i}" for i in range(40)] for line in range(20)]
    copies = []
    for day in range(10):
        changed = [list(line) for line in story]
        changed[day][7] = f"changed{day}"
        copies.append("\n".join(" ".join(line) for line in changed))
    others = [" ".join(f"other{page}x{i}" for i in range(30)) for page in range(20)]
    assert line_dedup.boilerplate_lines(documents(spark, copies + others)).collect() == []
