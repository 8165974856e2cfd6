"""Near-duplicate documents by SimHash fingerprints and deletion-variant signatures.

A fingerprint has one bit per majority of its word shingles' hashes.  Two fingerprints
that differ in at most three bits have a half that differs in at most one bit, so they
share a variant of that half with one bit deleted.  All variants are indexed and joined
by equality, and each candidate pair is verified on the full fingerprints.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.components import connected_components
from starwright.llm.joins import broadcast_if_small
from starwright.session import checkpoint_root, shuffle_partitions

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_SLICE = 1 << 20
_SEED = 42


def _word_slices(data: bytes) -> Iterator[list[bytes]]:
    """The words of a text, in lists cut between words so that memory stays bounded."""
    start = 0
    while start < len(data):
        gap = _SPACE.search(data, start + _SLICE)
        end = gap.start() if gap else len(data)
        yield _WORD.findall(data, start, end)
        start = end


def fingerprint(text: str | None, words: int = 3) -> int:
    """64-bit SimHash of a text's word shingles as a signed integer; 0 for a text without words.

    Only A-Z are lower-cased.  A text of fewer words than a shingle has its whole word
    sequence as its one shingle.  A bit is set if it is set in more than half the
    shingles' hashes, repeats included.
    """
    kept: list[bytes] = []
    ones, total = np.zeros(64, np.int64), 0
    for part in _word_slices((text or "").encode("utf-8", "replace").translate(_LOWER)):
        kept += part
        shingles = [b" ".join(s) for s in zip(*(kept[i:] for i in range(words)))]
        if shingles:
            h = np.array([xxhash.xxh64_intdigest(s, _SEED) for s in shingles], ">u8")
            ones += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
            total += len(h)
            kept = kept[len(kept) - words + 1:]
    if not total and kept:
        return int(np.array([xxhash.xxh64_intdigest(b" ".join(kept), _SEED)], np.uint64).view(np.int64)[0])
    return int(np.packbits(2 * ones > total).view(">i8")[0])


def near_duplicates(documents: DataFrame, words: int = 3, max_bits: int = 3) -> DataFrame:
    """Per document: doc_id, fingerprint (16 hex digits) and component_id.

    Documents are linked if their fingerprints differ in at most `max_bits` (0 to 3)
    bits; component_id is the smallest doc_id that links reach.  Null and empty texts
    have fingerprint 0 and are linked like any other.  Documents of one fingerprint
    are reduced to their smallest doc_id before any join, so a large group of copies
    costs no more than one document; near copies one bit apart are merged next, and what
    they were merged into is not compared with itself again.  Rows that repeat a doc_id
    are returned each, in the group of their own text; a null doc_id names no group.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("two halves with one deleted bit find at most 3 differing bits")
    checkpoint_root(documents.sparkSession)

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    prints = documents.select("doc_id", simhash("text").alias("print")).checkpoint()
    nodes = prints.groupBy("print").agg(F.min("doc_id").alias("node")).repartition(
        shuffle_partitions(documents.sparkSession), "print")
    if max_bits:
        close = nodes.select("node", "print", F.explode(F.array(*(
            F.lit(int(np.uint64(1 << i).view(np.int64))) for i in range(64)))).alias("bit")).select(
                F.col("node").alias("a"), F.col("print").bitwiseXOR(F.col("bit")).alias("print"))
        near = connected_components(close.join(nodes, "print").select("a", F.col("node").alias("b")))
        nodes = nodes.join(near, "node", "left").select(
            "print", F.coalesce("component", "node").alias("node")).checkpoint()
    if max_bits > 1:
        links = _variant_links(nodes, max_bits)
        nodes = nodes.join(connected_components(links), "node", "left").select(
            "print", F.coalesce("component", "node").alias("node"))
    return prints.join(nodes, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("node").alias("component_id"))


def _variant_links(nodes: DataFrame, max_bits: int, block: int = 20_000) -> DataFrame:
    """Pairs (a, b) of groups in `nodes` (print, node) that hold fingerprints within `max_bits`.

    Variants that only one group has are passed over.  Of two fingerprints in different groups,
    one lies outside the first group of their variant, so only those outside it are compared with
    all; where a variant has many, they are compared in blocks of about `block`, each a task's work.
    """
    variants = nodes.repartition(shuffle_partitions(nodes.sparkSession), "print").select(
        "print", "node", F.explode(F.expr(
            "flatten(transform(array(print & 4294967295, shiftrightunsigned(print, 32)), (half, h) ->"
            " transform(sequence(0, 31), i -> shiftleft(cast(h * 32 + i as bigint), 32)"
            " | (half & ~shiftleft(1L, i)))))")).alias("variant"))
    shared = variants.groupBy("variant").agg(
        F.min("node").alias("first"), F.max("node").alias("last"),
        F.ceil(F.count("*") / block).cast("int").alias("blocks")).where("first <> last").checkpoint()
    found = variants.join(broadcast_if_small(shared.drop("last")), "variant").checkpoint()
    left = found.where("node <> first").withColumn("block", F.expr("pmod(hash(print), blocks)")).alias("l")
    right = found.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).alias("r")
    return left.join(right, (F.col("l.variant") == F.col("r.variant")) & (F.col("l.block") == F.col("r.block"))
                     & (F.col("l.node") != F.col("r.node"))
                     & (F.bit_count(F.col("l.print").bitwiseXOR(F.col("r.print"))) <= max_bits)).select(
        F.col("l.node").alias("a"), F.col("r.node").alias("b"))
