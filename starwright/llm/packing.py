"""Packing of documents into token sequences with a controlled mixture of sources.

Every source is a queue of its documents' tokens, served in slots of a fixed quantum.
A queue earns tokens in proportion to its target share and is served when it is due,
that is, when the deficit between what it has earned and what it has been given reaches
a part of a slot.  When a queue is due depends only on the queues' totals, so the place of
any slot can be computed where its tokens lie: deficits carry over from window to window
and from one partition to the next without passing tokens or state between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwright.llm.joins import broadcast_if_small
from starwright.llm.word_tokens import forget_words, word_tokenizer
from starwright.session import new_work_dir

END_OF_DOCUMENT = 1


@dataclass(frozen=True)
class Layout:
    """Where the tokens of each queue go on one common token axis, cut into sequences.

    `totals` are the tokens of each queue, `rates` their target proportions.  Whole
    slots are interleaved by the time they fall due; what is left of each queue, less
    than a slot, follows in queue order.  The last tokens, too few for a sequence of
    `length`, fill sequences of decreasing powers of two, so nothing is padded.
    """

    totals: np.ndarray
    rates: np.ndarray
    length: int
    quantum: int

    def phases(self) -> np.ndarray:
        """The part of a slot that each queue must have earned to be served, spread evenly between 0 and 1.

        Queues of equal rates would otherwise all fall due at once and crowd the others out of whole windows.
        """
        return 0.05 + 0.9 * ((0.5 + np.arange(len(self.totals)) * (5 ** 0.5 - 1) / 2) % 1)

    def slot_rank(self, queue: np.ndarray, slot: np.ndarray) -> np.ndarray:
        """The number of slots of all queues served before each given slot."""
        phase = self.phases()
        due = (slot + phase[queue]) / self.rates[queue]
        rank = np.zeros(len(slot), np.int64)
        whole = self.totals // self.quantum
        for other in np.flatnonzero(whole):
            slots, rate, first = whole[other], self.rates[other], phase[other]

            def earlier(k: np.ndarray) -> np.ndarray:
                at = (k + first) / rate
                return (at < due) | ((at == due) & (other < queue))
            n = np.clip(np.ceil(due * rate - first), 0, slots).astype(np.int64)
            n -= (n > 0) & ~earlier(n - 1)
            n += (n < slots) & earlier(n)
            rank += n
        return rank

    def position(self, queue: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The place on the common axis of the token at place `at` of each queue."""
        slots = self.totals // self.quantum
        tails = slots.sum() * self.quantum + np.cumsum(self.totals % self.quantum) - self.totals % self.quantum
        slot = at // self.quantum
        whole = slot < slots[queue]
        place = tails[queue] + at % self.quantum
        place[whole] = self.slot_rank(queue[whole], slot[whole]) * self.quantum + at[whole] % self.quantum
        return place

    def last_starts(self) -> np.ndarray:
        """Starts of the sequences that hold the tokens after the last full one, and the end."""
        total = int(self.totals.sum())
        starts = [total - total % self.length]
        for bit in reversed(range(self.length.bit_length())):
            if total % self.length >> bit & 1:
                starts.append(starts[-1] + (1 << bit))
        return np.array(starts)

    def pieces(self, queue: np.ndarray, start: np.ndarray, tokens: np.ndarray) -> pd.DataFrame:
        """Cut documents, given by queue, place in it and size, into pieces of sequences.

        Columns: row (of the document), start (within it), length, sequence_id, offset.
        """
        n = np.where(tokens > 0, (start + tokens - 1) // self.quantum - start // self.quantum + 1, 0)
        row = np.repeat(np.arange(len(n)), n)
        slot = start[row] // self.quantum + np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        low = np.maximum(slot * self.quantum, start[row])
        high = np.minimum((slot + 1) * self.quantum, (start + tokens)[row])
        place = self.position(queue[row], low)
        ends = self.last_starts()

        def sequence(p: np.ndarray) -> np.ndarray:
            return np.where(p < ends[0], p // self.length,
                            ends[0] // self.length + np.searchsorted(ends, p, "right") - 1)

        parts = [(row, low - start[row], high - low, place)]
        while True:
            r, s, size, p = parts[-1]
            seq = sequence(p)
            end = np.where(p < ends[0], (seq + 1) * self.length,
                           ends[np.minimum(np.searchsorted(ends, p, "right"), len(ends) - 1)])
            over = p + size > end
            fits = np.where(over, end - p, size)
            parts[-1] = (r, s, fits, p)
            if not over.any():
                break
            parts.append((r[over], (s + fits)[over], (size - fits)[over], (p + fits)[over]))
        r, s, size, p = (np.concatenate(c) for c in zip(*parts))
        order = np.lexsort((s, r))
        r, s, size, p = r[order], s[order], size[order], p[order]
        seq = sequence(p)
        first = np.ones(len(r), bool)
        first[1:] = (r[1:] != r[:-1]) | (p[1:] != p[:-1] + size[:-1]) | (seq[1:] != seq[:-1])
        group = np.flatnonzero(first)
        size = np.add.reduceat(size, group) if len(group) else size
        r, s, p, seq = r[group], s[group], p[group], seq[group]
        base = np.where(p < ends[0], seq * self.length,
                        ends[np.maximum(np.searchsorted(ends, p, "right") - 1, 0)])
        return pd.DataFrame({"row": r, "start": s, "length": size, "sequence_id": seq, "offset": p - base})


def target_rates(totals: np.ndarray, shares: list[float | None]) -> np.ndarray:
    """Tokens that each queue earns over the corpus: its share of all, or its own total if it has none given.

    A queue of share 0 earns so little that it is first due when all others are empty.
    """
    rates = np.array([n if s is None else s * totals.sum() for n, s in zip(totals, shares)], float)
    served = rates > 0
    last = ((totals[served] + 1) / rates[served]).max(initial=1.0)
    rates[~served] = 0.01 / last * np.maximum(totals[~served], 1) / totals.max(initial=1)
    return rates


def pack_documents(documents: DataFrame, tokenizer_path: str, length: int = 2048, quantum: int = 256,
                   shares: dict[str, float] | None = None, special_tokens: bool = True) -> DataFrame:
    """Pieces of documents with their place in sequences of at most `length` tokens.

    Each document (doc_id, text, source) is encoded whole and ends with one
    end-of-document id.  `shares` are the target proportions of sources; by default each
    source has its share of the corpus, so every window shows the corpus's own mixture.  A
    source that runs out leaves its share to the others, and one of share 0 follows all others.
    Every source has a queue of its own, null (the source "") too; the totals of all sources are
    held in memory.  A null or empty text is its end-of-document id alone; rows that repeat a
    doc_id are packed each.  `special_tokens` tells whether the string of a special token within
    a text becomes that token.

    Columns: doc_id, start, length, ids (little-endian unsigned 32-bit), doc_tokens,
    sequence_id, offset, source.  `quantum` must divide `length`, a power of two.
    """
    if length & (length - 1) or length % quantum:
        raise ValueError("length must be a power of two and a multiple of quantum")
    spark = documents.sparkSession

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, shard, filled = word_tokenizer(tokenizer_path, special_tokens), TaskContext.get().partitionId(), {}
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch[at:at + 500]
                ids = [(tokenizer.encode(t) if t else b"") + end for t in part.text]
                tokens, start = [len(i) // 4 for i in ids], []
                for source, n in zip(part.source, tokens):
                    start.append(filled.get(source, 0))
                    filled[source] = start[-1] + n
                if tokenizer.small:
                    ids = [np.frombuffer(i, "<u4").astype("<u2").tobytes() for i in ids]
                yield pd.DataFrame({"doc_id": part.doc_id, "source": part.source, "shard": shard,
                                    "start": start, "tokens": tokens, "ids": ids,
                                    "width": 2 if tokenizer.small else 4})

    stored = new_work_dir(spark, "tokens")
    documents.select("doc_id", "text", F.coalesce("source", F.lit("")).alias("source")).mapInPandas(
        encode, "doc_id long, source string, shard int, start long, tokens long, ids binary, width int"
    ).write.option("compression", "zstd").parquet(stored)
    encoded = spark.read.parquet(stored)

    earlier = Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    places = encoded.groupBy("source", "shard").agg(F.sum("tokens").alias("tokens")).withColumn(
        "before", F.coalesce(F.sum("tokens").over(earlier), F.lit(0))).checkpoint()
    found = places.groupBy("source").agg(F.sum("tokens").alias("tokens")).orderBy("source").collect()
    queues = {r.source: i for i, r in enumerate(found)}
    totals = np.array([r.tokens for r in found], np.int64)
    layout = Layout(totals, target_rates(totals, [(shares or {}).get(s) for s in queues]), length, quantum)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forget_words()  # all texts are encoded, and the worker may run other operators next
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch[at:at + 500]
                found = layout.pieces(part.source.map(queues).to_numpy(), (part.before + part.start).to_numpy(),
                                      part.tokens.to_numpy())
                ids = [memoryview(np.frombuffer(i, f"<u{w}").astype("<u4")).cast("B")
                       for i, w in zip(part.ids, part.width)]
                low = 4 * found.start
                found["ids"] = [bytes(ids[r][a:b]) for r, a, b in zip(found.row, low, low + 4 * found.length)]
                rows = part.iloc[found.row]
                yield found.assign(doc_id=rows.doc_id.to_numpy(), doc_tokens=rows.tokens.to_numpy(),
                                   source=rows.source.to_numpy()).drop(columns="row")

    places = broadcast_if_small(places.select("source", "shard", "before"))
    return encoded.join(places, ["source", "shard"]).mapInPandas(
        cut, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, "
             "offset long, source string")


def piece_checksums(pieces: DataFrame) -> DataFrame:
    """The pieces with column ids replaced by ids_crc32, the unsigned CRC-32 of its bytes."""
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
