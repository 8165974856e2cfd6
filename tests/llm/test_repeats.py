"""Periodic runs against a word by word search, over small invented texts."""

import random

import numpy as np
import pytest

from starwright.llm.repeats import collapse_repeats, find_runs


def plain_runs(words, min_words, min_repeats):
    """Every stretch that keeps some period as long as it can, if no smaller period fits it."""
    found = []
    for q in range(1, len(words) // min_repeats + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            run = words[i:j + q]
            if len(run) >= max(min_words, min_repeats * q) and j > i and not any(
                    run[r:] == run[:-r] for r in range(1, q)):
                found.append((i, len(run), q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("bounds", [(6, 4), (2, 2), (3, 3), (1, 2)])
def test_runs_match_a_plain_search(bounds):
    rng = random.Random(5)
    for _ in range(1500):
        words = [rng.randrange(rng.choice([1, 2, 4])) for _ in range(rng.randrange(1, 50))]
        if rng.random() < 0.6:
            a, p = rng.randrange(len(words)), rng.randrange(1, 6)
            words = [words[i] if i < a else words[min(len(words) - 1, a + (i - a) % p)] for i in range(len(words))]
        assert find_runs(np.array(words), *bounds) == plain_runs(words, *bounds), words


def test_texts_are_judged_row_by_row(spark):
    verse = "round and\tround we go\n"
    long = " ".join(f"w{i}" for i in range(150_000)) + " end" * 60_000
    texts = [None, "", " \n", "go go go go go", "go go go go go go", "a " + verse * 5 + "Round", long, verse * 4, verse * 4]
    rows = spark.createDataFrame([(i % 8, t, "x", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, collapsed string, runs int")
    found = collapse_repeats(rows.repartition(1)).collect()
    assert len(found) == len(texts)
    by_text = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in found if r.doc_id}
    assert [by_text[i] for i in range(1, 6)] == [
        ([], ""), ([], ""), ([], "go go go go go"), ([(0, 6, 1)], "go"), ([(1, 25, 5)], "a round and round we go Round")]
    assert by_text[6] == ([(150_000, 60_000, 1)], long[:len(" ".join(f"w{i}" for i in range(150_000))) + 4])
    assert by_text[7] == ([(0, 20, 5)], "round and round we go")
    assert sorted(r.collapsed for r in found if r.doc_id == 0) == ["", "round and round we go"]
    assert collapse_repeats(rows.limit(0)).collect() == []


def test_bounds_that_make_no_run_are_refused(spark):
    with pytest.raises(ValueError):
        collapse_repeats(spark.createDataFrame([], "doc_id long, text string"), min_repeats=1)
