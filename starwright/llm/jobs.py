"""The operators of this package applied to a folder of tables.

Every job takes (spark, tables_dir), covers its whole table and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm import (exact_search, html_text, language, licenses, packing, phrase_index,
                            posting_lists, sampled_pieces, simhash, toxicity, urls)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(parts: int) -> Column:
    """The fold of a document, a checksum of its id modulo `parts`."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def vocabulary(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices found in every document."""
    return licenses.find_licenses(_table(spark, tables_dir, "documents"))


def chat_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four distinct sampled segmentations of every chat turn, for subword-regularised tuning.

    Columns: conv_id, turn, sample, ids, pieces, ids_crc32, log_prob, perturbed, inclusion.
    """
    found = sampled_pieces.sample_segmentations(
        _table(spark, tables_dir, "conversations"), ["conv_id", "turn"], vocabulary("piece_bpe_32k.model"))
    return found.select("conv_id", "turn", "sample", "ids", F.size("ids").alias("pieces"),
                        F.crc32(F.array_join("ids", " ").cast("binary")).alias("ids_crc32"),
                        "log_prob", "perturbed", "inclusion")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labelled documents outside fold 0 of 5."""
    documents = _table(spark, tables_dir, "documents")
    model = toxicity.fit_toxicity(documents, _table(spark, tables_dir, "labels").where(_fold(5) != 0))
    return toxicity.score_toxicity(documents, model).withColumn("held_out", _fold(5) == 0)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from the documents outside fold 2 of 4."""
    documents = _table(spark, tables_dir, "documents")
    model = language.fit_languages(documents.where(_fold(4) != 2))
    return language.identify_languages(documents, model).withColumn("held_out", _fold(4) == 2)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document cut into pieces of 2048-token sequences that keep the corpus's source mixture."""
    return packing.piece_checksums(packing.pack_documents(
        _table(spark, tables_dir, "documents"), vocabulary("word_bpe_49k.json")))


URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every page's URL by `URL_RULES`, or by the trust in its host where no rule fits."""
    return urls.judge_urls(_table(spark, tables_dir, "pages"), URL_RULES)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return html_text.main_text(_table(spark, tables_dir, "pages"))


def exact_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact 10 highest integer inner products of every hundredth vector."""
    return exact_search.exact_top_k(_table(spark, tables_dir, "embeddings"), queries_every=100)


def approximate_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """20 nearest vectors found for every twentieth vector."""
    return posting_lists.nearest_vectors(_table(spark, tables_dir, "embeddings"), queries_every=20)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items: hit words, and the items by number and checksum.

    `near_items` counts the items of which only scattered words are close together.
    """
    found = phrase_index.find_items(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    hit = F.aggregate("stretches", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(names.cast("binary"), 256).alias("items_sha256"),
                        (F.size("stretches") > 0).alias("contaminated"),
                        F.size("scattered_items").cast("long").alias("near_items"))
