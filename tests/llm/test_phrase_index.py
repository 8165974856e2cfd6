"""Phrases found through the positional index against a search of every place, over invented texts."""

import random
import re

import pytest

from starwright.llm import phrase_index
from starwright.llm.phrase_index import find_items

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def plain_search(text, items, words, near):
    """Covered words, occurring items and scattered items of one text."""
    doc, hit, whole, part = words_of(text), set(), set(), set()
    for item, item_text in items:
        w = words_of(item_text)
        for phrase in [w[i:i + words] for i in range(max(1, len(w) - words + 1))] if w else []:
            places = [i for i in range(len(doc)) if doc[i:i + len(phrase)] == phrase]
            hit.update(i + k for i in places for k in range(len(phrase)))
            if places:
                whole.add(item)
            if near and any(set(phrase) <= set(doc[i:i + near]) for i in range(len(doc))):
                part.add(item)
    return sorted(hit), sorted(whole - {None}), sorted(part - whole - {None})


@pytest.mark.parametrize("near, slice_phrases, block", [(0, 200_000, 1 << 17), (6, 200_000, 60), (5, 40, 300)])
def test_matches_equal_a_plain_search(spark, monkeypatch, near, slice_phrases, block):
    monkeypatch.setattr(phrase_index, "SLICE_PHRASES", slice_phrases)
    monkeypatch.setattr(phrase_index, "BLOCK_WORDS", block)
    rng = random.Random(near)
    text = lambda n: " ".join(rng.choice(["Ab", "c", "é1", "d,", "the", "The", "x-y", "zz."]) for _ in range(n))
    items = [(i // 2, text(rng.randrange(0, 9))) for i in range(20)] + [(None, "the the c"), (77, None), (78, "- !")]
    texts = [None, "", "...", "THE", items[3][1], "zz " * 400] + [text(rng.randrange(1, 40)) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "s", 3) for i, t in enumerate(texts + texts[-1:])],
                                 "doc_id long, text string, items string, block int").repartition(3)
    tests = spark.createDataFrame(items, "item_id long, text string")
    found = find_items(docs, tests, words=4, near=near).collect()
    assert len(found) == len(texts) + 1
    for r in found:
        hit = [i for s in r.stretches for i in range(s.start, s.end)]
        t = (texts + texts[-1:])[r.doc_id]
        assert (hit, r["items"], r.scattered_items) == plain_search(t, items, 4, near), t
        assert r.n_words == len(words_of(t))


def test_empty_tables_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "one two three"), (1, "two")], "doc_id long, text string")
    tests = spark.createDataFrame([("a", "Two")], "item_id string, text string")
    assert {(r.doc_id, r.n_words, tuple(r["items"])) for r in find_items(docs, tests).collect()} == {
        (None, 3, ("a",)), (1, 1, ("a",))}
    assert [r["items"] for r in find_items(docs, tests.limit(0)).collect()] == [[], []]
    assert find_items(docs.limit(0), tests).collect() == []
    with pytest.raises(ValueError):
        find_items(docs, tests, words=10, near=5)
