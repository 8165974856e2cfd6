"""Test items that occur in training documents, found with a positional inverted index.

The index is a stored table with a row per block of documents: the block's distinct words and,
for each, its places.  To find a phrase, the places of its rarest word in the block are shifted
to where the phrase would begin and intersected with those of the next rarest word, and so on;
most phrases end at a word that the block lacks.  A phrase whose words all stand close together
in any order is reported as well, as a sign of an edited copy.

The phrases are handed to the tasks in slices of bounded size, each of which reads the index once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from starwright.session import new_work_dir

# Words of a block; a longer document is a block of its own.
BLOCK_WORDS = 1 << 17
# Phrases handed to the tasks at once, counted once for each item that has them.
SLICE_PHRASES = 200_000
_TRIALS = 1 << 20
STRETCH = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
# A-Z become lower case; ASCII letters, digits and all other characters beyond ASCII form words.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
                    for c in range(256))


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


def _postings(block: list[tuple[object, list[bytes]]]) -> tuple:
    """One index row: doc_ids, doc_words, terms, counts and positions, counted through the whole block."""
    words = [w for _, doc in block for w in doc]
    ids = {w: i for i, w in enumerate(dict.fromkeys(words))}
    codes = np.fromiter(map(ids.__getitem__, words), np.uint16 if len(ids) <= 1 << 16 else np.uint32, len(words))
    return ([doc_id for doc_id, _ in block], np.array([len(doc) for _, doc in block], np.int32),
            b" ".join(ids).decode("utf-8"), np.bincount(codes, minlength=len(ids)).astype(np.int32),
            np.argsort(codes, kind="stable").astype(np.int32))


def index_words(documents: DataFrame, path: str) -> DataFrame:
    """Write the positional index of all words of `documents` (doc_id, text) to `path` and return it."""
    id_type = documents.schema["doc_id"].dataType
    schema = T.StructType([
        T.StructField("doc_ids", T.ArrayType(id_type)), T.StructField("doc_words", T.ArrayType(T.IntegerType())),
        T.StructField("terms", T.StringType()), T.StructField("counts", T.ArrayType(T.IntegerType())),
        T.StructField("positions", T.ArrayType(T.IntegerType()))])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(block: list) -> pa.RecordBatch:
            ids, *arrays = _postings(block)
            return pa.RecordBatch.from_arrays(
                [pa.array([ids], pa.list_(id_arrow)), *(
                    pa.array([a]) if isinstance(a, str)
                    else pa.ListArray.from_arrays(pa.array([0, len(a)], pa.int32()), pa.array(a)) for a in arrays)],
                names=schema.names)

        block, size, id_arrow = [], 0, None
        for batch in batches:
            id_arrow = batch.schema.field("doc_id").type
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                words = split_words(text.as_py())
                if block and size + len(words) > BLOCK_WORDS:
                    yield row(block)
                    block, size = [], 0
                block.append((doc_id, words))
                size += len(words)
        if block:
            yield row(block)

    documents.select("doc_id", "text").mapInArrow(build, schema).withColumn(
        "block", F.monotonically_increasing_id()).write.parquet(path)
    return documents.sparkSession.read.parquet(path)


class Phrases:
    """A slice of phrases, each with the items that have it, to be found in blocks of the index."""

    def __init__(self, pairs: list[tuple[str, object]], near: int):
        number: dict[str, int] = {}
        phrase = np.array([number.setdefault(p, len(number)) for p, _ in pairs], np.int64)
        by_phrase = np.argsort(phrase, kind="stable")
        self.items = [pairs[i][1] for i in by_phrase]
        self.first_item = np.r_[0, np.cumsum(np.bincount(phrase, minlength=len(number)))]
        self.terms: dict[str, int] = {}
        words = [[self.terms.setdefault(w, len(self.terms)) for w in p.split(" ")] for p in number]
        self.length = np.array([len(w) for w in words], np.int64)
        self.matrix = np.full((len(words), max(map(len, words), default=1)), -1, np.int64)
        for row, w in zip(self.matrix, words):
            row[:len(w)] = w
        self.near = near

    def items_of(self, phrases: np.ndarray) -> list:
        """Distinct ids of the items that have any of the phrases; items without an id are left out."""
        return list({self.items[i] for p in np.unique(phrases).tolist()
                     for i in range(self.first_item[p], self.first_item[p + 1])} - {None})

    def find(self, doc_words: np.ndarray, terms: list[str], counts: np.ndarray,
             positions: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(phrase, document, first word, or -1 for scattered words) of all matches in a block."""
        ends = np.cumsum(doc_words)
        term = np.fromiter((self.terms.get(t, -1) for t in terms), np.int64, len(terms))
        here = np.flatnonzero(term >= 0)
        # The last place of both tables stands for the padding of short phrases.
        place, count = np.zeros(len(self.terms) + 1, np.int64), np.zeros(len(self.terms) + 1, np.int64)
        place[term[here]], count[term[here]], count[-1] = here, counts[here], 1 << 40
        alive = np.flatnonzero((count[self.matrix] > 0).all(axis=1))
        if not len(alive):
            return
        begin = np.cumsum(counts) - counts
        keys = np.repeat(np.arange(len(terms), dtype=np.int64) << 32, counts) | positions
        rarest = np.argsort(count[self.matrix[alive]], axis=1, kind="stable")

        def stands(word: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            """Whether the word has a place from `low` to `high`; padding always has."""
            at = np.searchsorted(keys, (place[word] << 32) + low)
            return (word < 0) | (keys[np.minimum(at, len(keys) - 1)] - (place[word] << 32) - low <= high - low) & (
                at < len(keys))

        size = count[self.matrix[alive, rarest[:, 0]]]
        total, cut = np.cumsum(size), 0
        while cut < len(alive):
            done = total[cut - 1] if cut else 0
            end = max(cut + 1, int(np.searchsorted(total, done + _TRIALS, "right")))
            row = np.repeat(np.arange(cut, end), size[cut:end])
            within = np.arange(len(row)) - np.repeat(total[cut:end] - size[cut:end] - done, size[cut:end])
            anchor = positions[begin[place[self.matrix[alive[row], rarest[row, 0]]]] + within].astype(np.int64)
            doc = np.searchsorted(ends, anchor, "right")
            cut = end

            start, begins = anchor - rarest[row, 0], (ends - doc_words)[doc]
            hit = np.flatnonzero((start >= begins) & (start + self.length[alive[row]] <= ends[doc]))
            for k in range(1, self.matrix.shape[1]):
                at = start[hit] + rarest[row[hit], k]
                hit = hit[stands(self.matrix[alive[row[hit]], rarest[row[hit], k]], at, at)]
            yield alive[row[hit]], doc[hit], start[hit]

            rest = np.delete(np.arange(len(row)), hit) if self.near else hit[:0]
            # First each word must stand near enough to the rarest, then all within one window.
            for low, high in [(1 - self.near, self.near - 1), *((-b, self.near - 1 - b) for b in range(self.near))]:
                left = rest
                for k in range(1, self.matrix.shape[1]):
                    left = left[stands(self.matrix[alive[row[left]], rarest[row[left], k]],
                                       np.maximum(anchor[left] + low, begins[left]),
                                       np.minimum(anchor[left] + high, ends[doc[left]] - 1))]
                if high - low >= self.near:
                    rest = left
                else:
                    yield alive[row[left]], doc[left], np.full(len(left), -1, np.int64)


@F.pandas_udf(T.ArrayType(STRETCH))
def _joined(stretches: pd.Series) -> pd.Series:
    """Stretches in order, those that overlap or touch joined."""
    out = []
    for found in stretches:
        joined: list[dict] = []
        for start, end in sorted((s["start"], s["end"]) for s in found):
            if joined and start <= joined[-1]["end"]:
                joined[-1]["end"] = max(end, joined[-1]["end"])
            else:
                joined.append({"start": start, "end": end})
        out.append(joined)
    return pd.Series(out, dtype="object")


def _matches(index: DataFrame, phrases: Phrases, item_type: T.DataType) -> DataFrame:
    """Per matched document of the index: block, doc (its number there), stretches, items and scattered items."""
    schema = T.StructType([
        T.StructField("block", T.LongType()), T.StructField("doc", T.LongType()),
        T.StructField("stretches", T.ArrayType(STRETCH)), T.StructField("items", T.ArrayType(item_type)),
        T.StructField("scattered", T.ArrayType(item_type))])
    arrow = to_arrow_schema(schema)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                doc_words, counts, positions = (
                    batch.column(c)[i].values.to_numpy() for c in ("doc_words", "counts", "positions"))
                terms = batch.column("terms")[i].as_py().split(" ") if len(counts) else []
                found = [m for m in phrases.find(doc_words, terms, counts, positions) if len(m[0])]
                if found:
                    yield pa.RecordBatch.from_pylist(list(documents_of(
                        batch.column("block")[i].as_py(), np.cumsum(doc_words) - doc_words,
                        *map(np.concatenate, zip(*found)))), schema=arrow)

    def documents_of(block: int, begins: np.ndarray, phrase: np.ndarray, doc: np.ndarray,
                     start: np.ndarray) -> Iterator[dict]:
        order = np.argsort(doc, kind="stable")
        for mine in np.split(order, np.flatnonzero(np.diff(doc[order])) + 1):
            whole, part = mine[start[mine] >= 0], mine[start[mine] < 0]
            first = np.unique(np.stack([start[whole], phrases.length[phrase[whole]]]), axis=1)
            yield {"block": block, "doc": int(doc[mine[0]]), "items": phrases.items_of(phrase[whole]),
                   "scattered": phrases.items_of(phrase[part]),
                   "stretches": [{"start": s, "end": s + n} for s, n in zip(
                       (first[0] - begins[doc[mine[0]]]).tolist(), first[1].tolist())]}

    return index.select("block", "doc_words", "terms", "counts", "positions").mapInArrow(search, schema)


def item_phrases(items: DataFrame, words: int) -> DataFrame:
    """Distinct (phrase, item_id): every run of `words` consecutive words of an item, or all of a shorter one."""
    @F.pandas_udf("array<string>")
    def phrases(texts: pd.Series) -> pd.Series:
        return pd.Series([[b" ".join(w[i:i + words]).decode("utf-8") for i in range(max(1, len(w) - words + 1))]
                          if w else [] for w in map(split_words, texts)])

    return items.select(F.explode(phrases("text")).alias("phrase"), "item_id").distinct()


def find_items(documents: DataFrame, items: DataFrame, words: int = 10, near: int = 15,
               index: DataFrame | None = None) -> DataFrame:
    """Where texts of `items` (item_id, text) occur in `documents` (doc_id, text).

    Words are runs of ASCII letters and digits and of characters beyond ASCII; A-Z equal a-z.  An
    item occurs in a document that holds `words` of its consecutive words one after the other, or
    all words of a shorter item.  It is scattered there if it does not occur but all words of such
    a phrase stand within `near` words, in any order (0: not looked for).

    One row per document, also of repeated ones: doc_id, n_words, stretches (start, end: the words
    covered by occurring phrases, numbered from 0, in order and apart), items and scattered_items
    (distinct ids, sorted).  A null or empty text has no words.  An item without an id still covers
    words but is not listed; rows that repeat an item add nothing.  `index` is the result of
    `index_words` for the documents, if it is there already.
    """
    if near and near < words:
        raise ValueError("a phrase does not fit within `near` words")
    spark, item_type = documents.sparkSession, items.schema["item_id"].dataType
    if index is None:
        index = index_words(documents, new_work_dir(spark, "word-index"))
    phrases = item_phrases(items, words).checkpoint()
    slices = max(1, -(-phrases.count() // SLICE_PHRASES))
    found = []
    for k in range(slices):
        part = phrases.where(F.pmod(F.xxhash64("phrase", "item_id"), F.lit(slices)) == k).collect()
        found.append(_matches(index, Phrases([tuple(r) for r in part], near), item_type))
    gathered = reduce(DataFrame.union, found).groupBy("block", "doc").agg(*(
        F.flatten(F.collect_list(c)).alias(c) for c in ("stretches", "items", "scattered")))
    docs = index.select("block", F.posexplode(F.arrays_zip("doc_ids", "doc_words")).alias("doc", "_d")).select(
        "block", F.col("doc").cast("long").alias("doc"), F.col("_d.doc_ids").alias("doc_id"),
        F.col("_d.doc_words").cast("long").alias("n_words"))
    filled = {c: F.coalesce(c, F.array().cast(T.ArrayType(kind))) for c, kind in (
        ("stretches", STRETCH), ("items", item_type), ("scattered", item_type))}
    return docs.join(gathered.withColumn("stretches", _joined("stretches")), ["block", "doc"], "left").select(
        "doc_id", "n_words", filled["stretches"].alias("stretches"),
        F.array_sort(F.array_distinct(filled["items"])).alias("items"),
        F.array_sort(F.array_except(filled["scattered"], filled["items"])).alias("scattered_items"))
