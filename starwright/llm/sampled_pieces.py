"""Distinct sampled segmentations of texts into the pieces of a SentencePiece vocabulary.

Every segmentation of a text has a probability given by its pieces.  Adding Gumbel noise
to the log-probabilities and taking the highest draws segmentations without replacement.
The noise of a whole subtree of segmentations can be drawn before looking into it, so an A*
search with exact bounds goes straight to the highest ones and never lists the others.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

_SPACE = "▁"
_WORD = re.compile(f"{_SPACE}*[^{_SPACE}]+|{_SPACE}+")
_BYTE = re.compile(r"<0x([0-9A-F]{2})>")
_MEMORY = 40_000


class PieceSampler:
    """The segmentations of single words, and samples over whole texts.

    The vocabulary of a unigram model carries log-probabilities; that of a merge-based
    model carries ranks, which are turned into a Zipf law.  `sharpness` multiplies the
    log-probabilities: at 0 all segmentations are equally likely, high values keep to the
    best ones.  Characters outside the vocabulary become byte pieces.
    """

    def __init__(self, model_file: str, sharpness: float):
        model = SentencePieceProcessor(model_file=model_file)
        pieces = [(model.id_to_piece(i), i, model.get_score(i)) for i in range(model.get_piece_size())
                  if not model.is_control(i) and not model.is_unknown(i) and not model.is_unused(i)]
        ranked = all(s == round(s) for _, _, s in pieces)
        weight = lambda s: sharpness * (-math.log(2 - max(s, -1e6)) if ranked else s)
        self.bytes = {int(m[1], 16): i for p, i, _ in pieces if (m := _BYTE.fullmatch(p))}
        self.pieces = {p: (i, weight(s)) for p, i, s in pieces if not _BYTE.fullmatch(p)}
        self.texts = {i: p for p, (i, _) in self.pieces.items()}
        self.values = {i: b for b, i in self.bytes.items()}
        self.longest = max(map(len, self.pieces), default=1)
        self.rare = min((w for _, w in self.pieces.values()), default=0.0)
        self._words: dict[str, list] = {}

    def word(self, word: str) -> list:
        """Per place in the word: cumulative probabilities, log-probabilities, ends and ids of its next piece."""
        known = self._words.get(word)
        if known is not None:
            return known
        n = len(word)
        nodes, rest = [None] * n, [0.0] * (n + 1)
        for i in range(n - 1, -1, -1):
            edges = [(j, (p[0],), p[1]) for j in range(i + 1, min(n, i + self.longest) + 1)
                     if (p := self.pieces.get(word[i:j]))]
            if not edges or edges[0][0] > i + 1:
                spelt = tuple(self.bytes[b] for b in word[i].encode("utf-8", "replace"))
                edges.append((i + 1, spelt, self.rare * len(spelt)))
            logs = [w + rest[j] for j, _, w in edges]
            top = max(logs)
            rest[i] = top + math.log(sum(math.exp(x - top) for x in logs))
            logs = [x - rest[i] for x in logs]
            total, sums = 0.0, []
            for x in logs:
                total += math.exp(x)
                sums.append(total)
            nodes[i] = (sums, logs, [e[0] for e in edges], [e[1] for e in edges])
        if len(self._words) >= _MEMORY:
            self._words.clear()
        self._words[word] = nodes
        return nodes

    def sample(self, text: str, k: int, seed: int) -> list[tuple[list[int], float, float, float]]:
        """Up to `k` distinct segmentations: ids, log-probability, perturbed score and inclusion probability.

        They come in falling order of the perturbed score, fewer than `k` only if the text has no more.
        """
        rng = np.random.default_rng(seed)
        words = [self.word(w) for w in _WORD.findall(_SPACE + text.replace(" ", _SPACE))] if text else []
        paths: list[tuple] = []
        bound, prefix, at, place, pick = float(rng.gumbel()), ([], [], []), 0, 0, None
        while True:
            steps, logs, picks = (list(x) for x in prefix)
            first = len(logs)
            uniform = iter(rng.random(sum(map(len, words[at:])) + 1).tolist())
            for w in range(at, len(words)):
                nodes = words[w]
                n = len(nodes)
                while place < n:
                    sums, probs, ends, _ = nodes[place]
                    if pick is None:
                        pick = min(bisect_right(sums, next(uniform) * sums[-1]), len(ends) - 1)
                    steps.append((w, place))
                    picks.append(pick)
                    logs.append(probs[pick])
                    place = ends[pick]
                    pick = None
                place = 0
            done = np.cumsum(logs) if logs else np.zeros(1)
            before = done - logs if logs else np.zeros(0)
            other = np.log(np.maximum(-np.expm1(np.minimum(logs, 0.0)), 1e-300)) if logs else np.zeros(0)
            single = np.array([len(words[w][p][2]) == 1 for w, p in steps], bool)
            bounds = self._below(bound, before + other, rng)
            bounds[:first] = -np.inf
            bounds[single] = -np.inf
            paths.append([steps, logs, picks, bounds, {}, float(done[-1]), bound])
            if first:
                self._exclude(paths, words, source, first - 1, picks[first - 1], bound, rng)
            if len(paths) > k:
                break
            source = max(range(len(paths)), key=lambda p: paths[p][3].max(initial=-np.inf))
            bounds = paths[source][3]
            i = int(bounds.argmax()) if len(bounds) else 0
            if not len(bounds) or bounds[i] == -np.inf:
                break
            bound = float(bounds[i])
            steps, logs, picks = paths[source][:3]
            at, place = steps[i]
            taken = paths[source][4].get(i, {picks[i]})
            node = words[at][place]
            pick = self._other(node, taken, rng)
            prefix = (steps[:i] + [(at, place)], logs[:i] + [node[1][pick]], picks[:i] + [pick])
            place, pick = node[2][pick], None
            if place == len(words[at]):
                at, place = at + 1, 0
        limit = paths[k][6] if len(paths) > k else -np.inf
        return [([i for (w, p), c in zip(path[0], path[2]) for i in words[w][p][3][c]], path[5], path[6],
                 1.0 if limit == -np.inf else float(-np.expm1(-np.exp(min(path[5] - limit, 30.0)))))
                for path in paths[:k]]

    @staticmethod
    def _below(bound: float, location: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Gumbel draws at the given locations, each conditioned to lie below `bound`."""
        return -np.logaddexp(-bound, np.log(rng.standard_exponential(len(location))) - location)

    def _exclude(self, paths: list, words: list, source: int, i: int, pick: int, bound: float,
                 rng: np.random.Generator) -> None:
        """Take a choice out of the alternatives left at step `i` of a path, and bound the rest anew."""
        steps, logs, picks, bounds, taken, _, _ = paths[source]
        gone = taken.setdefault(i, {picks[i]})
        gone.add(pick)
        w, place = steps[i]
        left = sum(math.exp(x) for c, x in enumerate(words[w][place][1]) if c not in gone)
        bounds[i] = self._below(bound, np.array([sum(logs[:i]) + math.log(left)]), rng)[0] if left else -np.inf

    @staticmethod
    def _other(node: tuple, taken: set[int], rng: np.random.Generator) -> int:
        """A choice at a place, drawn by probability from those not taken."""
        left = [c for c in range(len(node[2])) if c not in taken]
        top = max(node[1][c] for c in left)
        weights = np.cumsum([math.exp(node[1][c] - top) for c in left])
        return left[min(int(np.searchsorted(weights, rng.random() * weights[-1], "right")), len(left) - 1)]

    def decode(self, ids: list[int]) -> str:
        """The text of a segmentation."""
        spelt = b"".join(bytes([self.values[i]]) if i in self.values else self.texts[i].encode() for i in ids)
        return spelt.decode("utf-8", "replace").replace(_SPACE, " ")[1:]


_loaded: dict[tuple[str, float], PieceSampler] = {}


def piece_sampler(model_file: str, sharpness: float) -> PieceSampler:
    """The sampler of a model file, kept by the Python worker for its later tasks."""
    key = (model_file, sharpness)
    if key not in _loaded:
        _loaded[key] = PieceSampler(model_file, sharpness)
    return _loaded[key]


def sample_segmentations(texts: DataFrame, keys: list[str], model_file: str, samples: int = 4,
                         sharpness: float = 0.5) -> DataFrame:
    """Rows of `keys`, sample (from 1), ids, log_prob, perturbed and inclusion, for each text.

    Each row of `texts` (the key columns and text) gets up to `samples` distinct
    segmentations, without replacement; `inclusion` is the probability that the
    segmentation is among them given the score that cut the others off.  The noise is
    seeded by the row's keys, so a rerun gives the same segmentations.  A null or empty
    text has one segmentation, without pieces.
    """

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sampler = piece_sampler(model_file, sharpness)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch[at:at + 1000]
                found = [(row, n + 1, *s) for row, (text, seed) in enumerate(zip(part.text, part["_seed"]))
                         for n, s in enumerate(sampler.sample(text or "", samples, seed))]
                out = pd.DataFrame(found, columns=["row", "sample", "ids", "log_prob", "perturbed", "inclusion"])
                rows = part.iloc[out.row.to_numpy(dtype=int)]
                yield out.drop(columns="row").assign(**{k: rows[k].to_numpy() for k in keys})

    kinds = ", ".join(f"`{k}` {texts.schema[k].dataType.simpleString()}" for k in keys)
    return texts.select(*keys, "text", F.abs(F.xxhash64(*keys) % (1 << 62)).alias("_seed")).mapInPandas(
        draw, f"{kinds}, sample int, ids array<int>, log_prob double, perturbed double, inclusion double")


def decode_segmentations(segmentations: DataFrame, model_file: str) -> DataFrame:
    """`segmentations` with column text, decoded from column ids; null ids give a null text."""

    @F.pandas_udf("string")
    def decoded(ids: pd.Series) -> pd.Series:
        sampler = piece_sampler(model_file, 0.5)
        return pd.Series([None if i is None else sampler.decode(i) for i in ids], dtype=object)

    return segmentations.withColumn("text", decoded("ids"))
