"""Pipeline from raw documents to packed training sequences.

STAGES lists the stages in order.  Each takes (spark, docs, tables_dir) and returns a
DataFrame, which is stored before the next stage reads it as its docs; all but the last
return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm import jobs, language, packing, simhash, toxicity
from starwright.llm.joins import broadcast_if_small
from starwright.session import new_work_dir


def _text_key() -> Column:
    """Tells texts apart; the classifiers judge a document by its text alone."""
    return F.concat(F.hex(F.xxhash64("text")), F.hex(F.hash("text")))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(_text_key().alias("doc_id"), "text")


def _without(docs: DataFrame, rejected: DataFrame, key: Column) -> DataFrame:
    """The documents whose `key` is not a doc_id of the `rejected` ones."""
    gone = broadcast_if_small(rejected.select(F.col("doc_id").alias("_gone")).distinct().checkpoint())
    return docs.join(gone, key == F.col("_gone"), "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: those without a letter or text.

    Only these go: a text with letters stays however unsure its language is, also if column
    lang is null in every row, so that no language can be learnt.  Rows are judged by their text,
    whether or not their doc_id is null or repeated.
    """
    model = language.fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify_languages(_texts(docs), model)
    return _without(docs, found.where(F.col("lang_pred") == language.UNDETERMINED), _text_key())


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a classifier fitted on the labelled ones predicts to be toxic.

    Rows are judged by their text, whether or not their doc_id is null or repeated.
    """
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return _without(docs, toxicity.score_toxicity(_texts(docs), model).where("predicted = 1"), _text_key())


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of every group of near duplicates.

    A doc_id names one document: of rows that repeat a doc_id, the one with the smallest text
    stays (null first, then by the other columns).  Rows without a doc_id are all kept.
    """
    repeated = docs.groupBy("doc_id").count().where("count > 1").select("doc_id").checkpoint()
    if not repeated.isEmpty():
        by_text = ["text", *(c for c in docs.columns if c not in ("doc_id", "text"))]
        once = docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(
            F.min(F.struct(*by_text)).alias("_kept")).select("doc_id", "_kept.*").checkpoint()
        docs = _without(docs, repeated, F.col("doc_id")).unionByName(once)
    return _without(docs, simhash.near_duplicates(docs).where("component_id <> doc_id"), F.col("doc_id"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut the documents into pieces of training sequences that keep the sources' mixture."""
    return packing.piece_checksums(packing.pack_documents(docs, jobs.vocabulary("word_bpe_49k.json")))


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        stored = new_work_dir(spark, "stage")
        stage(spark, docs, tables_dir).write.parquet(stored)
        docs = spark.read.parquet(stored)
    return docs
