"""Main text of web pages by comparing each page with its nearest neighbour on the host.

Pages of a host are ordered by URL path and each is paired with the nearest one that is not
a copy or another edition of it.  The text lines of both are aligned by their longest common subsequence; lines they share are
template text and are deleted.  The markup then settles what a comparison can't: lines in
menus, adverts, forms and the like go even if no neighbour has them, and lines of an
article element stay even if the neighbour is a copy of the page.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.joins import broadcast_if_small
from starwright.llm.urls import host_of, path_of
from starwright.operators.ordering import row_number, running_total

OPEN, ARTICLE, FURNITURE = 0, 1, 2
_STRETCH = 1000

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|svg|noscript|iframe|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.I | re.S)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong "
                    "sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_FURNITURE_TAGS = frozenset("head nav aside footer form menu dialog button select".split())
_FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent footer "
    "masthead menu nav navbar navigation newsletter notice popup promo related share sharing sidebar social "
    "sponsored subscribe toolbar".split())


def _is_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in _FURNITURE_TAGS or tag == "header" and not in_article:
        return True
    return tag not in ("html", "body", "article", "main") and any(
        word in _FURNITURE_NAMES for groups in _NAMED.findall(attributes)
        for word in re.split(r"[^a-z]+", "".join(groups).lower()))


def text_lines(page: str | None) -> list[tuple[int, str]]:
    """The text lines of a page in order, each with what the markup says of it.

    A line is the text of one block, character references decoded and white space
    turned into single spaces; empty lines are left out.
    """
    lines: list[tuple[int, str]] = []
    run: list[str] = []
    article, skipped, depth, at = 0, "", 0, 0

    def close() -> None:
        line = " ".join(html.unescape("".join(run)).split())
        if line:
            lines.append((FURNITURE if skipped else ARTICLE if article else OPEN, line))
        run.clear()

    page = page or ""
    for m in _MARKUP.finditer(page):
        run.append(page[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag or tag in _INLINE and not skipped and not m[4]:
            continue
        opens = not m[2]
        furniture = opens and not skipped and tag not in _VOID and _is_furniture(tag, m[4], article > 0)
        if tag not in _INLINE or furniture or tag == skipped:
            close()
        if tag in ("article", "main"):
            article = max(article + (1 if opens else -1), 0)
            if opens and not furniture and skipped in _FURNITURE_TAGS:
                skipped = ""
        elif tag == "body" and opens:
            skipped = ""
        if furniture:
            skipped, depth = tag, 1
        elif skipped == tag:
            depth += 1 if opens else -1
            if not depth:
                skipped = ""
    run.append(page[at:])
    close()
    return lines


def _lengths(a: list[int], b: list[int], keep: list[int] | None = None) -> int:
    """Bits of the places in `b` where the longest common subsequence with `a` grows, as zeros."""
    places: dict[int, int] = {}
    for j, x in enumerate(b):
        places[x] = places.get(x, 0) | 1 << j
    full = (1 << len(b)) - 1
    v = full
    for x in a:
        u = v & places.get(x, 0)
        v = (v + u | v - u) & full
        if keep is not None:
            keep.append(v)
    return v


def shared_lines(a: list[int], b: list[int], table_bits: int = 1 << 31) -> list[int]:
    """Places in `a` of one longest common subsequence with `b`.

    Works on rows of bits; if their table would exceed `table_bits`, `a` is halved where
    the best alignment crosses, so memory stays bounded.
    """
    if not a or not b:
        return []
    if len(a) * len(b) > table_bits and len(a) > 1:
        half = len(a) // 2
        grow = lambda v, n: np.concatenate([[0], np.cumsum([1 - (v >> j & 1) for j in range(n)])])
        upper = grow(_lengths(a[:half], b), len(b))
        lower = grow(_lengths(a[half:][::-1], b[::-1]), len(b))[::-1]
        cut = int((upper + lower).argmax())
        return shared_lines(a[:half], b[:cut], table_bits) + [
            half + i for i in shared_lines(a[half:], b[cut:], table_bits)]
    rows: list[int] = []
    _lengths(a, b, rows)
    found, j = [], len(b) - 1
    for i in range(len(a) - 1, -1, -1):
        while j >= 0 and rows[i] >> j & 1:
            j -= 1
        if j < 0:
            break
        if i == 0 or rows[i - 1] >> j & 1:
            found.append(i)
            j -= 1
    return found[::-1]


def _likeness(a: list[int], b: list[int], sizes: dict[int, int]) -> float:
    """The share of the text of two pages that lies in lines which both have in the same order."""
    total = sum(sizes[x] for x in a) + sum(sizes[x] for x in b)
    return 2 * sum(sizes[a[i]] for i in shared_lines(a, b)) / total if total else 1.0


def template_lines(pages: DataFrame, copy: float = 0.8) -> DataFrame:
    """(page_id, version, deleted) with the places of template lines, for the pages that have any.

    Only line hashes are compared and shuffled.  Pages follow one another in the path order of
    their host.  A page that shares at least `copy` of its text with the page before it is a copy
    or another edition of it, and says nothing about the template; such pages form a group.  A
    page is aligned with the last page before its group, or with the first one after it at the
    beginning of a host.  Pages of a host that are all alike, and those without a host or
    page_id, have no template lines.  `version` tells rows of one page_id apart.
    """

    def hashes(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [text_lines(page) for page in batch]
            yield pd.DataFrame({
                "lines": [np.array([xxhash.xxh64_intdigest(t) for _, t in f], np.uint64).view(np.int64)
                          for f in found],
                "sizes": [[len(t) for _, t in f] for f in found],
                "free": [[i for i, (kind, _) in enumerate(f) if kind == OPEN] for f in found]})

    @F.pandas_udf("boolean")
    def differs(lines: pd.Series, sizes: pd.Series, before: pd.Series, before_sizes: pd.Series) -> pd.Series:
        return pd.Series([b is None or _likeness(list(a), list(b), dict(zip(a, n)) | dict(zip(b, m))) < copy
                          for a, n, b, m in zip(lines, sizes, before, before_sizes)], dtype=bool)

    @F.pandas_udf("array<int>")
    def deleted(lines: pd.Series, free: pd.Series, other: pd.Series) -> pd.Series:
        return pd.Series([sorted(set(o) & set(shared_lines(list(a), list(b)))) for a, o, b in zip(lines, free, other)])

    slim = pages.where("page_id IS NOT NULL").select(
        "page_id", _version(), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
        F.pandas_udf(hashes, "lines array<long>, sizes array<int>, free array<int>")("html").alias("found")).where(
        "host <> ''").select("page_id", "version", "host", "path", "found.*")
    placed = row_number(slim, [F.col(c) for c in ("host", "path", "page_id", "version")], "place")
    before = placed.select("host", (F.col("place") + 1).alias("place"), F.col("lines").alias("before"),
                           F.col("sizes").alias("before_sizes"))
    begun = placed.join(before, ["host", "place"], "left").withColumn(
        "new", differs("lines", "sizes", "before", "before_sizes").cast("long")).select(
        "page_id", "version", "host", "place", "lines", "free", "new")
    grouped = running_total(begun, [F.col("place")], "group", F.col("new"))
    groups = grouped.groupBy("group").agg(F.min("host").alias("host"), F.min("place").alias("first"),
                                          F.max("place").alias("last"))
    # Of a large group, each stretch of pages has its own row to meet, so none gathers in one task.
    stretch = lambda first: F.floor((F.col("place") - first) / _STRETCH)
    beside = groups.select("host", "group", F.explode(F.sequence(F.lit(0).cast("long"), F.floor(
        (F.col("last") - F.col("first")) / _STRETCH))).alias("stretch"), F.explode(F.array(
            F.struct((F.col("first") - 1).alias("place"), F.lit(0).alias("choice")),
            F.struct((F.col("last") + 1).alias("place"), F.lit(1).alias("choice")))).alias("to"))
    other = beside.select("host", "group", "stretch", "to.*").join(
        placed.select("host", "place", "lines"), ["host", "place"]).groupBy("group", "stretch").agg(
        F.min_by("lines", "choice").alias("other"))
    return grouped.join(groups.select("group", "first"), "group").withColumn("stretch", stretch(F.col("first"))).join(
        other, ["group", "stretch"]).select("page_id", "version", deleted("lines", "free", "other").alias(
            "deleted")).where("size(deleted) > 0")


def _version() -> Column:
    return F.xxhash64("url", "html").alias("version")


def main_text(pages: DataFrame) -> DataFrame:
    """Per page: page_id, url, text (its kept lines joined by spaces) and n_chars.

    A null or empty page has an empty text.  On a page with an article or main element,
    only that element's lines are kept.  Rows that repeat a page_id are judged one by one.
    """

    def text(page: pd.Series, deleted: pd.Series) -> pd.Series:
        out = []
        for p, gone in zip(page, deleted):
            lines = text_lines(p)
            least = ARTICLE if any(kind == ARTICLE for kind, _ in lines) else OPEN
            gone = set() if gone is None else set(gone)
            out.append(" ".join(t for i, (kind, t) in enumerate(lines) if kind == least and i not in gone))
        return pd.Series(out, dtype=object)

    deleted = template_lines(pages).dropDuplicates(["page_id", "version"]).checkpoint()
    return pages.select("page_id", "url", "html", _version()).join(
        broadcast_if_small(deleted, 100_000), ["page_id", "version"], "left").select(
        "page_id", "url", F.pandas_udf(text, "string")("html", "deleted").alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long"))
