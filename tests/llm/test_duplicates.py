"""Near duplicates and repeated passages against plain versions of the same rules."""

from __future__ import annotations

import random

from riskspark.llm.chunk_dedup import without_repeats
from riskspark.llm.components import connected_components
from riskspark.llm.near_duplicates import near_duplicates, one_of_each


def _components(texts: dict[int, str], size: int, percent: int) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    root = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_duplicates_equal_brute_force(spark, words):
    draw, texts = random.Random(3), {}
    for family in range(6):
        base = words(90, family).split()
        for _ in range(7):
            copy = list(base)
            for _ in range(draw.randint(0, 4)):
                copy[draw.randrange(len(copy))] = "edit%d" % draw.randrange(50)
            texts[len(texts)] = " ".join(copy)
    texts |= {50: None, 51: "", 52: "one", 53: "ONE", 54: "one two"}
    for n in (7, 8, 10, 11):  # and one word more: the fewest shingles at which unequal sets link, and one fewer
        texts |= {100 + n: words(n, 100 + n), 200 + n: words(n, 100 + n) + " more"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for size, percent in ((3, 90), (5, 80)):
        found = {r.doc_id: r.component_id for r in near_duplicates(docs, words=size, percent=percent).collect()}
        assert found == _components(texts, size, percent)


def test_one_of_each_keeps_columns_and_odd_rows(odd_docs, no_docs):
    kept = one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert {0, 1, 2, 3, 4, 5, 7, 8, 10, None} == set(ids)
    assert one_of_each(no_docs).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 140)}


def test_repeated_passage_stays_only_where_it_comes_first(spark, words, odd_docs, no_docs):
    passage = words(70, 1)
    texts = [words(50, 2) + " " + passage, "x " + words(60, 3) + " " + passage + " " + words(40, 4), words(80, 5)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in without_repeats(docs).collect()}
    assert found[0] == texts[0] and found[2] == texts[2]
    assert " ".join(passage.split()[20:50]) not in found[1]
    assert found[1].startswith("x " + words(50, 3)[:200]) and found[1].endswith(words(40, 4)[-150:])
    odd = without_repeats(odd_docs)
    assert odd.columns == odd_docs.columns and odd.count() == odd_docs.count() and without_repeats(no_docs).count() == 0
    assert {r.doc_id: r.text for r in odd.collect()}[9] == ""
