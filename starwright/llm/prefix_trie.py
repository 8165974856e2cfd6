"""The trie of the openings that conversations share, and what storing each opening once would save.

The trie is built by halves, as a van Emde Boas layout splits a tree.  All conversations are cut
at half the greatest depth, and each distinct first half under the root is named after its
smallest conversation.  What follows the cut is a forest of tries below those names, and what
lies above it is a trie of half the height; both are cut again in the same way, all in one pass,
so the number of passes is logarithmic in the longest conversation.  Totals go the other way:
tries of height 1, 2, 4, ... are grafted below the ones above them, adding what each lower
trie holds to the nodes on the path to its root.

Turns are rows throughout, never arrays of a conversation, and equal conversations are reduced to
one before the trie is built, so neither a very long conversation nor a very common one gathers
in a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.operators.ordering import row_number

_TOGETHER = 4096  # ids of one range, joined to one string before they are hashed


def number_turns(turns: DataFrame) -> DataFrame:
    """The turns with `place`, counted from 1 within each conv_id by turn (null first), role and text.

    Turns without a conv_id belong to no conversation and are left out.
    """
    placed = row_number(turns.where("conv_id IS NOT NULL"), [
        F.col("conv_id").asc(), F.col("turn").asc_nulls_first(), F.col("role").asc_nulls_first(),
        F.col("text").asc_nulls_first()], "_at")
    first = placed.groupBy("conv_id").agg((F.min("_at") - 1).alias("_before"))
    return placed.join(first, "conv_id").withColumn("place", F.col("_at") - F.col("_before")).drop("_at", "_before")


def _digest(*parts: Column) -> Column:
    return F.unhex(F.sha2(F.concat(*parts), 256))


def _halvings(turns: DataFrame) -> list[DataFrame]:
    """For every k a table of the stretches of 2**k turns: conv_id, its number, digest and turns.

    The last table has one row per conversation, whose digest stands for all of its turns.
    """
    levels = [turns]
    longest = turns.agg(F.max("number")).first()[0] or 0
    while longest:
        half = F.col("number") % 2
        levels.append(levels[-1].groupBy("conv_id", F.shiftright("number", 1).alias("number")).agg(
            _digest(F.max(F.when(half == 0, F.col("digest"))),
                    F.coalesce(F.max(F.when(half == 1, F.col("digest"))), F.lit(b""))).alias("digest"),
            F.sum("turns").alias("turns")).checkpoint())
        longest >>= 1
    return levels


def _name_prefixes(levels: list[DataFrame], root: int) -> DataFrame:
    """(conv_id, depth, node): the name of every prefix of every conversation, its smallest conv_id."""
    names = levels[0].select("conv_id", F.lit(0).cast("long").alias("depth"),
                             F.lit(root).cast("long").alias("node")).distinct().checkpoint()
    for k in reversed(range(len(levels))):
        height = 1 << k
        upper = levels[k].where((F.col("number") % 2 == 0) & (F.col("turns") == height)).select(
            "conv_id", (F.col("number") * height).alias("depth"), "digest")
        cut = upper.join(names.withColumnRenamed("node", "above"), ["conv_id", "depth"]).withColumn(
            "depth", F.col("depth") + height)
        key = ["depth", "above", "digest"]
        named = cut.join(cut.groupBy(*key).agg(F.min("conv_id").alias("node")), key)
        names = names.union(named.select("conv_id", "depth", "node")).checkpoint()
    return names


def _graft_totals(own: DataFrame, names: DataFrame, height: int) -> DataFrame:
    """Sum `leaves` and `saved` of nodes (depth, node, parent, ...) over all nodes below them, themselves included."""
    parents = own.select("depth", "node", "parent")
    totals = own.select("depth", "node", "leaves", "saved")
    h = 1
    while h < height:
        roots = totals.where((F.col("depth") - 1) % (2 * h) == h).join(parents, ["depth", "node"])
        lower = roots.groupBy((F.col("depth") - 1).alias("cut"), F.col("parent").alias("conv_id")).agg(
            F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
        path = lower.select("conv_id", "leaves", "saved",
                            F.explode(F.sequence(F.col("cut") - (h - 1), F.col("cut"))).alias("depth"))
        grafts = path.join(names, ["conv_id", "depth"]).select("depth", "node", "leaves", "saved")
        totals = totals.union(grafts).groupBy("depth", "node").agg(
            F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")).checkpoint()
        h *= 2
    return totals


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie of all conversations, and the node where each conversation ends.

    `turns` has conv_id, turn, role and text; a null role or text is an empty one, and turns are
    taken in the order of `number_turns`.  `conversations` has every conv_id, also those without
    turns; ids that are null or repeated there add nothing.  Of a table without any conversation
    both results are empty.

    A node is a distinct opening of `depth` turns, from the root with none.  Nodes: conv_id, the
    smallest conversation that begins so (with depth, its key); depth; parent_conv_id, null for
    the root; n_convs, how many conversations begin so; n_children; n_leaves, the nodes without
    children in its subtree, itself included; saved_tokens, the words that its subtree would not
    store again if each node were stored once.  Ends: conv_id, node, depth.
    """
    members = conversations.select("conv_id").where("conv_id IS NOT NULL").distinct().checkpoint()
    root, n_members = members.agg(F.min("conv_id"), F.count("*")).first()
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = number_turns(turns).select(
        "conv_id", (F.col("place") - 1).alias("number"),
        _digest(F.octet_length(role).cast("string"), F.lit(" "), role, text).alias("digest"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
        F.lit(1).cast("long").alias("turns")).checkpoint()

    levels = _halvings(said.drop("words"))
    copies = levels[-1].groupBy("digest").agg(F.min("conv_id").alias("first"), F.count("*").alias("copies"))
    kept = copies.select(F.col("first").alias("conv_id"), "copies").checkpoint()
    names = _name_prefixes([x.join(kept, "conv_id", "left_semi") for x in levels], root)
    last = levels[-1].join(copies, "digest").select("conv_id", "first", F.col("turns").alias("depth")).join(
        names.withColumnRenamed("conv_id", "first"), ["first", "depth"]).select("conv_id", "node", "depth")
    ends = members.join(last, "conv_id", "left").select(
        "conv_id", F.coalesce("node", F.lit(root)).alias("node"), F.coalesce("depth", F.lit(0)).alias("depth"))

    above = names.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"))
    nodes = names.where("depth > 0").join(kept, "conv_id").groupBy("depth", "node").agg(
        F.sum("copies").alias("n_convs")).withColumnRenamed("node", "conv_id")
    nodes = nodes.join(above, ["conv_id", "depth"]).join(
        said.select("conv_id", (F.col("number") + 1).alias("depth"), "words"), ["conv_id", "depth"]).checkpoint()
    children = nodes.groupBy(F.col("parent").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.count("*").alias("n_children"))
    nodes = nodes.join(children, ["conv_id", "depth"], "left").fillna(0, ["n_children"])
    own = nodes.select("depth", F.col("conv_id").alias("node"), "parent",
                       (F.col("n_children") == 0).cast("long").alias("leaves"),
                       ((F.col("n_convs") - 1) * F.col("words")).alias("saved")).checkpoint()
    totals = _graft_totals(own, names, 1 << (len(levels) - 1)).withColumnRenamed("node", "conv_id")

    columns = ["conv_id", "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children",
               F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens")]
    top = totals.where("depth = 1").agg(
        F.lit(root).cast("long").alias("conv_id"), F.lit(0).cast("long").alias("depth"),
        F.lit(None).cast("long").alias("parent"), F.lit(n_members).cast("long").alias("n_convs"),
        F.count("*").alias("n_children"), F.greatest(F.coalesce(F.sum("leaves"), F.lit(0)), F.lit(1)).alias("leaves"),
        F.coalesce(F.sum("saved"), F.lit(0)).alias("saved")).where("n_convs > 0")
    return nodes.join(totals, ["conv_id", "depth"]).select(*columns).union(top.select(*columns)), ends


def ids_sha256(ends: DataFrame) -> DataFrame:
    """Per (node, depth) the SHA-256 of its conv_ids in ascending order, joined by commas, as `ends_sha256`.

    Ids are joined in ranges and then hashed piece by piece in order, so a node where very many
    conversations end is never held as a whole.
    """
    span = F.col("conv_id") - F.pmod("conv_id", F.lit(_TOGETHER))
    pieces = ends.groupBy("node", "depth", span.alias("span")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def hash_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, digest = None, None
        for batch in batches:
            done = []
            for node, depth, ids in zip(batch["node"], batch["depth"], batch["ids"]):
                if key == (node, depth):
                    digest.update(b"," + ids.encode())
                    continue
                if key:
                    done.append((*key, digest.hexdigest()))
                key, digest = (node, depth), hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["node", "depth", "ends_sha256"])
        if key:
            yield pd.DataFrame([(*key, digest.hexdigest())], columns=["node", "depth", "ends_sha256"])

    return pieces.repartition("node", "depth").sortWithinPartitions("node", "depth", "span").mapInPandas(
        hash_pieces, "node long, depth long, ends_sha256 string")
