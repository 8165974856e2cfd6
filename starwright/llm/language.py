"""Language identification by error-correcting output codes.

Every language gets a codeword of a Hadamard matrix.  One binary classifier on hashed
character n-grams predicts each bit; decoding adds up each bit's logistic loss against
every codeword, weighted by how reliable that bit was in training, and takes the
nearest codeword.  A few wrong bits are thus outvoted, and a text about equally near to
two codewords is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.linear import fit_logistic
from starwright.llm.ngrams import ngram_buckets
from starwright.llm.sampling import bounded_sample

SIZES = (2, 3)
BITS = 11
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their codewords (languages, bits) of -1 and 1, the classifiers and their trust."""

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    trust: np.ndarray


def codewords(n: int) -> np.ndarray:
    """`n` rows of a Hadamard matrix of at least 8 rows, without constant or repeated columns."""
    size = 8
    while size < n + 1:
        size *= 2
    h = np.ones((1, 1), np.int8)
    while len(h) < size:
        h = np.block([[h, h], [h, -h]])
    code = np.unique(h[1:n + 1], axis=1)
    return code[:, (code != code[0]).any(axis=0)] if n > 1 else code[:, :1]


def _frequencies(texts: pd.Series) -> np.ndarray:
    """Square roots of the n-gram frequencies of each text, a unit vector per text."""
    x = np.zeros((len(texts), 1 << BITS), np.float32)
    for i, text in enumerate(texts):
        for h in ngram_buckets(text, SIZES, BITS):
            x[i] += np.bincount(h, minlength=1 << BITS)
    return np.sqrt(x / np.maximum(x.sum(axis=1, keepdims=True), 1))


def fit_languages(labelled: DataFrame, sample_rows: int = 8_000) -> LanguageModel:
    """Learn the languages in column lang from the texts of at most about `sample_rows` rows.

    `labelled` has doc_id, text and lang; rows with a null text or lang are ignored.  Rare
    languages are sampled more densely, so that each one is learnt.
    """
    known = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch[at:at + 256]
                yield pd.DataFrame({"lang": part.lang, "x": [
                    r.tobytes() for r in _frequencies(part.text).astype(np.float16)]})

    rows = bounded_sample(known, "doc_id", sample_rows, "lang").mapInPandas(
        features, "lang string, x binary").toPandas()
    languages = sorted(rows.lang.unique())
    if not languages:
        return LanguageModel([], np.zeros((0, 1)), np.zeros(((1 << BITS) + 1, 1)), np.ones(1))
    x = np.frombuffer(b"".join(rows.x), np.float16).reshape(len(rows), -1).astype(np.float32)
    code = codewords(len(languages))
    target = code[np.searchsorted(languages, rows.lang)]
    w = fit_logistic(x, target > 0, l2=1e-5)
    right = ((x @ w[:-1] + w[-1] > 0) == (target > 0)).mean(axis=0)
    return LanguageModel(languages, code, w, right / right.sum())


def identify_languages(documents: DataFrame, model: LanguageModel, margin: float = 0.05) -> DataFrame:
    """Per document: doc_id, lang_pred, score from 0 to 1, and ambiguous.

    The score is the share of the nearest codeword in the likelihood of all of them; a
    document is ambiguous if the runner-up's share is within `margin` of it.  A text
    that is null or has no letter, or any text under a model without languages, is
    `und` with score 0, and not ambiguous.
    """

    names = np.array(model.languages, object)

    def decode(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest codeword and the sorted shares of all, per text."""
        z = _frequencies(texts) @ model.weights[:-1] + model.weights[-1]
        code = model.codewords.astype(np.float32)
        loss = np.logaddexp(0, -z[:, None, :] * code[None]) @ (model.trust * code.shape[1])
        likely = np.exp(loss.min(axis=1, keepdims=True) - loss)
        share = likely / likely.sum(axis=1, keepdims=True)
        return share.argmax(axis=1), np.sort(share, axis=1)

    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            out = pd.DataFrame({"lang_pred": UNDETERMINED, "score": 0.0, "ambiguous": False},
                               index=range(len(texts)))
            lettered = np.flatnonzero([t is not None and any(map(str.isalpha, t)) for t in texts])
            for at in range(0, len(lettered) if len(names) else 0, 256):
                rows = lettered[at:at + 256]
                best, shares = decode(texts.iloc[rows])
                out.loc[rows, "lang_pred"] = names[best]
                out.loc[rows, "score"] = shares[:, -1].astype(float)
                if len(names) > 1:
                    out.loc[rows, "ambiguous"] = shares[:, -1] - shares[:, -2] < margin
            yield out

    found = F.pandas_udf(identify, "lang_pred string, score double, ambiguous boolean")
    return documents.select("doc_id", found("text").alias("found")).select("doc_id", "found.*")
