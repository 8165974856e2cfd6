"""Operators on documents: small invented texts with nulls, empty texts, copies and extra columns."""

import math
import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starwright.llm import language, licenses, packing, sampled_pieces, simhash, toxicity
from starwright.llm.components import connected_components
from starwright.llm.sampling import bounded_sample

DOCS = "doc_id long, text string, lang string, source string, score string, fingerprint string"


def documents(spark, texts, source=None):
    """Rows with columns that clash with the names of results."""
    return spark.createDataFrame(
        [(i, t, None, source(i) if source else "a", "x", "y") for i, t in enumerate(texts)], DOCS)


def tokenizer_folder():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def plain_fingerprint(text):
    """Bit by bit, from the definition."""
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", lower) if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups_match_all_pairs(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcdeÉ") for _ in range(4))
    texts = [None, "", " \t\n", "One", "one", "two Words", "x" * 3_000_000 + " tail of text"]
    for _ in range(25):
        base = [word() for _ in range(120)]
        texts.append(" ".join(base))
        for _ in range(4):
            base[rng.randrange(120)] = word()
            texts.append("  ".join(base))
    rows = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [rows[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    group = list(range(len(texts)))
    for _ in texts:
        for i, p in enumerate(prints):
            group[i] = min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3)
    assert [rows[i].component_id for i in range(len(texts))] == group
    assert len(set(group)) < len(set(prints))
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


def test_links_within_one_very_common_half(spark):
    rng = random.Random(6)
    prints = [5 << 32 | rng.getrandbits(10) << rng.choice([0, 11, 22]) for _ in range(400)]
    prints = sorted(set(prints))
    nodes = spark.createDataFrame([(p, i // 3) for i, p in enumerate(prints)], "print long, node long")
    expected = {frozenset((i // 3, j // 3)) for i, p in enumerate(prints) for j, q in enumerate(prints)
                if i // 3 != j // 3 and (p ^ q).bit_count() <= 3}
    for block in (7, 20_000):
        links = simhash._variant_links(nodes, 3, block).collect()
        assert {frozenset((r.a, r.b)) for r in links} == expected


def test_long_texts_are_hashed_across_slices():
    text = " ".join(f"w{i % 977}" for i in range(300_000))
    assert simhash.fingerprint(text) & (1 << 64) - 1 == plain_fingerprint(text)


def test_components_of_a_path_a_star_and_a_loop(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (3, 2), (2, 3)]
    found = {r.node: r.component for r in connected_components(
        spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 10 for i in range(10, 41)} | {i: 100 for i in range(100, 160)} | {2: 2, 3: 2}


def test_toxicity_is_learnt_and_holds_for_unseen_and_odd_texts(spark):
    rng = random.Random(2)
    filler = lambda n: " ".join("".join(rng.choice("aeiounrst") for _ in range(6)) for _ in range(n))
    texts = [filler(30) + (" you awful zzwretch " if i % 4 == 0 else " ") + filler(30) for i in range(400)]
    texts += [None, "", filler(20_000) + " zzwretch " + filler(20_000)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (5, None), (9999, 1)],
                                   "doc_id long, toxic int")
    scores = {r.doc_id: r for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()}
    assert len(scores) == len(texts) and all(0 <= r.score <= 1 for r in scores.values())
    assert all(scores[i].predicted == (i % 4 == 0) for i in range(400))
    assert [scores[i].predicted for i in (400, 401, 402)] == [0, 0, 1]
    none = toxicity.fit_toxicity(docs, labels.limit(0))
    assert {r.predicted for r in toxicity.score_toxicity(docs, none).collect()} == {0}


def test_languages_of_unseen_and_odd_texts(spark):
    rng = random.Random(3)
    letters = {"aa": "aeiklm", "bb": "ourst", "cc": "äöünpd"}
    write = lambda lang: " ".join("".join(rng.choice(letters[lang]) for _ in range(5)) for _ in range(20))
    rows = [(i, write(lang), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 60)]
    train = spark.createDataFrame(rows[:120] + [(900, None, "aa"), (901, "x", None)],
                                  "doc_id long, text string, lang string")
    model = language.fit_languages(train)
    test = spark.createDataFrame(rows[120:] + [(800, None, "aa"), (801, "", "aa"), (802, "12 ?!", "aa")],
                                 "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.identify_languages(test, model).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows[120:])
    assert [(found[i].lang_pred, found[i].score) for i in (800, 801, 802)] == [("und", 0.0)] * 3
    nothing = language.identify_languages(test, language.fit_languages(train.limit(0)))
    assert {r.lang_pred for r in nothing.collect()} == {"und"}


def test_rare_languages_and_labels_are_sampled(spark):
    rows = [(i, "abc " * 5 if i % 500 else "xyz " * 5, "aa" if i % 500 else "bb") for i in range(1, 2001)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_languages(docs, sample_rows=100)
    assert model.languages == ["aa", "bb"]
    labels = docs.select("doc_id", (F.col("lang") == "bb").cast("int").alias("toxic"))
    sample = bounded_sample(labels, "doc_id", 100, "toxic").groupBy("toxic").count().collect()
    found = {r.toxic: r["count"] for r in sample}
    assert found[1] == 4 and 50 < found[0] < 150


def test_codewords_differ_in_many_bits():
    for n in (2, 4, 9, 40):
        code = language.codewords(n)
        assert min((a != b).sum() for i, a in enumerate(code) for b in code[:i]) >= max(1, code.shape[1] // 2)


@pytest.mark.parametrize("quantum", [64, 256])
def test_packing_places_every_token_once_without_padding(spark, quantum):
    path = os.path.join(tokenizer_folder(), "word_bpe_49k.json")
    rng = random.Random(4)
    texts = [None, "", "Σίσυφος, naïve\tDon't 12.5 ...", "sea <|endoftext|>tide", "word " * 50_000] + [
        " ".join(rng.choice(["Sea", "tide,", "harbour.", "é", "42", "x-y"]) for _ in range(rng.randrange(1, 900)))
        for _ in range(60)]
    docs = documents(spark, texts, lambda i: None if i % 7 == 0 else "big" if i % 3 else f"s{i % 5}").repartition(5)
    rows = packing.pack_documents(docs, path, length=512, quantum=quantum).collect()
    plain = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        ids = plain.encode(text or "", add_special_tokens=False).ids if text else []
        own = sorted((r.start, bytes(r.ids)) for r in rows if r.doc_id == i)
        assert np.frombuffer(b"".join(b for _, b in own), "<u4").tolist() == ids + [1]
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0) and r.length == len(r.ids) // 4
        sequences[r.sequence_id] = r.offset + r.length
    sizes = [sequences[i] for i in sorted(sequences)]
    assert all(n & (n - 1) == 0 for n in sizes) and sizes[:-9] == [512] * len(sizes[:-9])
    assert packing.pack_documents(docs.limit(0), path).count() == 0


def test_every_window_keeps_the_mixture():
    totals = np.array([60_000, 30_000, 10_000])
    layout = packing.Layout(totals, totals.astype(float), 2048, 256)
    pieces = layout.pieces(np.arange(3), np.zeros(3, np.int64), totals)
    early = pieces[pieces.sequence_id < 40]
    got = early.groupby("row").length.sum() / early.length.sum()
    assert np.allclose(got, [0.6, 0.3, 0.1], atol=0.01)


def test_every_source_has_its_share_of_every_window():
    totals = np.array([50_000] * 150 + [100, 90_000])
    shares = [None] * 149 + [0.2, None, 0.0]
    rates = packing.target_rates(totals, shares)
    pieces = packing.Layout(totals, rates, 2048, 256).pieces(np.arange(152), np.zeros(152, np.int64), totals)
    places = pieces.sequence_id * 2048 + pieces.offset
    full = pieces[pieces.sequence_id < totals.sum() // 2048].sort_values(["sequence_id", "offset"])
    assert (places[full.index].to_numpy() == np.cumsum(full.length.to_numpy()) - full.length.to_numpy()).all()
    early = pieces[places < 128_000].groupby("row").length.sum()
    expected = np.append(rates[:150], 0) / rates[:150].sum() * 128_000
    assert all(abs(early.get(i, 0) - expected[i]) <= 512 for i in range(150))
    assert places[pieces.row == 151].min() >= totals[:150].sum() // 256 * 256 - 150 * 256


def test_licence_notices_and_their_places(spark):
    texts = ["Some prose.\nReleased under the MIT license\nMore prose.", "licensed under CC BY-NC 4.0.", None, "",
             "A story about a driving license and other things that people carry.",
             licenses.TEMPLATES["MIT"][1].replace(" of ", "\nof ")]
    rows = {r.doc_id: r for r in licenses.find_licenses(documents(spark, texts)).collect()}
    assert [rows[i].license for i in range(6)] == ["MIT", "CC-BY-NC-4.0", None, None, None, "MIT"]
    assert texts[0][rows[0].start:rows[0].start + rows[0].length] == "Released under the MIT license"
    assert licenses.find_licenses(documents(spark, [])).count() == 0


def test_licence_notices_with_any_white_space_and_in_very_long_texts(spark):
    # Made-up texts around published notices.
    notice = "Released under the MIT License."
    texts = [notice.replace(" ", "\t"), notice.replace(" ", "\u00a0"), notice.replace(" ", "-"),
             "x" * 200_000 + "\n" + notice + " " * 200_000, " ".join(f"w{i}" for i in range(300_000)) + " " + notice]
    rows = licenses.find_licenses(documents(spark, texts)).collect()
    assert [(r.license, r.score) for r in rows] == [("MIT", 1.0)] * 5


def test_notices_are_those_of_comparing_every_line_with_every_template(spark):
    rng = random.Random(5)
    words = "Released under the MIT License ISC BSD 3-Clause Licensed CC BY 4.0 sea".split()
    texts = [" ".join(rng.choice(words) for _ in range(rng.randrange(1, 6))) for _ in range(300)]
    short = {name: [t[0]] for name, t in licenses.TEMPLATES.items() if len(t[0]) < 45}

    def dice(a, b):
        a, b = ({(x, y) for x, y in zip(w, w[1:] or [""])} for w in (
            re.findall(r"[a-z]+|\d+\.\d+|\d+", t.lower()) for t in (a, b)))
        return 2 * len(a & b) / (len(a) + len(b))

    for r in licenses.find_licenses(documents(spark, texts), short).collect():
        best = max(dice(texts[r.doc_id], t) for ts in short.values() for t in ts)
        whole = [m for m in r.matches if m.length == len(texts[r.doc_id])]
        assert bool(whole) == (best >= 0.8) or r.matches and best < 0.8
        assert not whole or best < 0.8 or math.isclose(whole[0].score, best)


def test_licence_notices_within_longer_lines(spark):
    # Made-up notices.
    texts = ["Copyright 2020 Ann Lee. Released under the MIT License. See the file for details.",
             f"İ. About this file. {licenses.TEMPLATES['Apache-2.0'][1]} All else is in the manual, which see.",
             "The band released under the MIT dome a record that no license covers, and then went home.",
             "Text and pictures are licensed under CC BY-SA 4.0. Code is released under the MIT License, as ever."]
    rows = {r.doc_id: r for r in licenses.find_licenses(documents(spark, texts)).collect()}
    found = [[(m.license, texts[i][m.start:m.start + m.length]) for m in rows[i].matches] for i in range(4)]
    assert found[0] == [("MIT", "Released under the MIT License")]
    assert [name for name, _ in found[1]] == ["Apache-2.0"] and len(found[1][0][1]) > 200
    assert found[2] == []
    assert found[3] == [("CC-BY-SA-4.0", "licensed under CC BY-SA 4.0"), ("MIT", "released under the MIT License")]


def segmentations(sampler, text):
    """Every segmentation of a text with its log-probability, by brute force."""
    found = [((), 0.0)]
    for word in re.findall("▁*[^▁]+|▁+", "▁" + text.replace(" ", "▁")):
        nodes, grown = sampler.word(word), []
        stack = [((), 0.0, 0)]
        while stack:
            ids, p, at = stack.pop()
            if at == len(nodes):
                grown.append((ids, p))
            else:
                stack += [(ids + i, p + q, end) for _, qs, ends, pieces in [nodes[at]]
                          for q, end, i in zip(qs, ends, pieces)]
        found = [(a + b, p + q) for a, p in found for b, q in grown]
    return dict(found)


def test_segmentations_are_drawn_without_replacement():
    sampler = sampled_pieces.PieceSampler(os.path.join(tokenizer_folder(), "piece_bpe_32k.model"), 0.2)
    exact = segmentations(sampler, "the a")
    assert math.isclose(sum(map(math.exp, exact.values())), 1)
    everything = sampler.sample("the a", 1000, 1)
    assert {tuple(s[0]) for s in everything} == set(exact) and len(everything) == len(exact)
    weighed = dict.fromkeys(exact, 0.0)
    for seed in range(6000):
        for ids, p, _, inclusion in sampler.sample("the a", 2, seed):
            assert math.isclose(p, exact[tuple(ids)], abs_tol=1e-9)
            weighed[tuple(ids)] += 1 / inclusion / 6000
    common = [s for s in exact if exact[s] > math.log(0.02)]
    assert len(common) > 2 and all(abs(weighed[s] - 1) < 0.25 for s in common)


def test_segmentations_decode_to_the_text(spark):
    model = os.path.join(tokenizer_folder(), "piece_bpe_32k.model")
    texts = [" thé  cat\n☃𝒳 ", "a", "", None, "word " * 2000]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "k long, text string, sample string")
    found = sampled_pieces.sample_segmentations(df, ["k"], model, samples=3)
    rows = sampled_pieces.decode_segmentations(found, model).collect()
    assert all(r.text == (texts[r.k] or "") for r in rows)
    assert len({(r.k, tuple(r.ids)) for r in rows}) == len(rows) and {r.k for r in rows} == set(range(5))
