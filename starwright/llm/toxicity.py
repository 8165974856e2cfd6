"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios.

Each hashed character n-gram is weighed by how much more often labelled toxic
documents contain it than clean ones do; a logistic regression is then fitted on the
scaled presence features, both classes weighing the same.  Presence, not frequency, is used, so a few toxic words
count as much in a very long document as in a short one.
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

SIZES = (4, 5)
BITS = 20
#: Chi-square from which an n-gram counts as evidence; chance hits would add up in long texts.
_SIGNIFICANT = 25


@dataclass(frozen=True)
class ToxicityModel:
    """Chosen n-gram buckets, the weight of each, and the bias."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float


def _lookup(buckets: np.ndarray) -> np.ndarray:
    table = np.full(1 << BITS, -1, np.int32)
    table[buckets] = np.arange(len(buckets), dtype=np.int32)
    return table


def _present(text: str | None, table: np.ndarray) -> np.ndarray:
    """Sorted feature numbers whose n-gram occurs in the text."""
    found = [np.unique(f[f >= 0]) for f in (table[h] for h in ngram_buckets(text, SIZES, BITS))]
    return np.unique(np.concatenate(found)) if found else np.zeros(0, np.int32)


def fit_toxicity(documents: DataFrame, labels: DataFrame, sample_rows: int = 20_000,
                 features: int = 512, smoothing: float = 1.0) -> ToxicityModel:
    """Learn from `labels` (doc_id, toxic 0/1) and the texts of those `documents`.

    At most about `sample_rows` labelled documents are used, more densely chosen from a rare class, which bounds the labels
    that are broadcast and the features that reach the driver.  If the sample's classes lie
    apart, the boundary is set a third of the way from the clean ones to the toxic ones, so a
    text with one toxic word among many that others combine is still found.  Rows without a label
    or document are ignored; conflicting labels of one document count as toxic.  With
    no labelled rows, or only one class, the model gives every text that class's share
    as its score.
    """
    labelled = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(
        F.max("toxic").alias("toxic"))
    sample = bounded_sample(labelled, "doc_id", sample_rows, "toxic")
    rows = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(
        "text", F.col("toxic").cast("int").alias("toxic"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, docs = np.zeros((2, 1 << BITS), np.int32), np.zeros(2, np.int64)
        for batch in batches:
            for text, toxic in zip(batch.text, batch.toxic):
                h = list(ngram_buckets(text, SIZES, BITS))
                if h:
                    seen[toxic, np.unique(np.concatenate(h))] += 1
                docs[toxic] += 1
        used = np.flatnonzero(seen.any(axis=0))
        yield pd.DataFrame({"bucket": np.append(used, -1),
                            "clean": np.append(seen[0, used], docs[0]),
                            "toxic": np.append(seen[1, used], docs[1])})

    counts = rows.mapInPandas(count, "bucket long, clean long, toxic long").groupBy("bucket").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).checkpoint()
    total = counts.where("bucket = -1").first()
    if not total or not total.clean or not total.toxic:
        share = (total.toxic / max(total.toxic + total.clean, 1)) if total else 0.0
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), 30.0 if share else -30.0)
    in_toxic = (F.col("toxic") + smoothing) / (total.toxic + 2 * smoothing)
    in_clean = (F.col("clean") + smoothing) / (total.clean + 2 * smoothing)
    pooled = (F.col("toxic") + F.col("clean") + smoothing) / (total.toxic + total.clean + 2 * smoothing)
    chi_square = (in_toxic - in_clean) ** 2 / (pooled * (1 - pooled) * (1 / total.toxic + 1 / total.clean))
    ratio = F.log(in_toxic / in_clean)
    top = counts.where((F.col("bucket") >= 0) & (chi_square > _SIGNIFICANT)).select(
        "bucket", ratio.alias("ratio"), ((in_toxic - in_clean) * ratio).alias("evidence")).orderBy(
        F.desc("evidence"), "bucket").limit(features).collect()
    buckets = np.array([r.bucket for r in top])
    ratios = np.array([r.ratio for r in top], np.float32)

    def presence(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = _lookup(buckets)
        for batch in batches:
            yield pd.DataFrame({"toxic": batch.toxic, "found": [
                _present(text, table).astype(np.int16).tobytes() for text in batch.text]})

    fitted = rows.mapInPandas(presence, "toxic int, found binary").toPandas()
    x = np.zeros((len(fitted), len(buckets)), np.float32)
    for i, found in enumerate(fitted.found):
        at = np.frombuffer(found, np.int16)
        x[i, at] = ratios[at]
    scale = float(np.sqrt((x**2).sum(axis=1).mean())) or 1.0
    toxic = fitted.toxic.to_numpy()
    w = fit_logistic(x / scale, toxic[:, None], l2=1e-6, steps=600,
                     weight=np.where(toxic, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean())))
    margin = x / scale @ w[:-1, 0]
    clean_end, toxic_start = np.quantile(margin[toxic == 0], 0.999), np.quantile(margin[toxic == 1], 0.01)
    bias = -(2 * clean_end + toxic_start) / 3 if clean_end < toxic_start else float(w[-1, 0])
    return ToxicityModel(buckets, w[:-1, 0] * ratios / scale, float(bias))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per document: doc_id, score from 0 to 1 and predicted (1 from a score of 0.5).

    Null and empty texts have no n-grams and get the score of the bias alone.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = _lookup(model.buckets)
        for texts in batches:
            z = np.array([model.weights[_present(text, table)].sum() for text in texts]) + model.bias
            yield pd.Series(1 / (1 + np.exp(-np.clip(z, -30, 30))), dtype=float)

    return documents.select("doc_id", score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
