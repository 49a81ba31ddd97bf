"""Removing the lines that a site repeats on too many of its pages, in built-in functions only.

Lines are counted by their hash, and the counts are summed before they are shuffled, so neither a
huge site nor a line on every page loads one task. A site can have no more boilerplate lines than
its mean number of lines per page divided by the ratio, however many pages it has.

Copies of a page repeat its lines too, but those are its content. So exact copies count as one page,
and a page of which the site repeats nearly everything is left whole. That is judged by sentences,
since one changed word would make a whole paragraph of a near copy look like its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.llm.frames import ROW, pack_row, unpack_row
from sojourn.operators.keyed import join_lookup, with_join_hint
from sojourn.storage.scratch import materialize

MAX_RATIO = 0.02
# On a site with few pages even a line that is on a single one exceeds the ratio.
MIN_PAGES = 3
# A page with more than this share of its characters in frequent sentences is taken for a near copy.
MAX_SHARED = 0.8


def boilerplate_lines(
    pages: DataFrame,
    host: Column | str,
    text: str = "text",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """The `line_hash` of each `host`'s boilerplate, with its `pages` and their `ratio` to all.

    A line is boilerplate if more than `max_ratio` of the host's pages have it, and `min_pages` at
    least. Lines end at line feeds and are compared exactly. Blank lines are never boilerplate.
    Each different text of a host is one page, the null text too. A null host is the empty one.
    """
    pages = pages.select(_host_key(host).alias("host"), F.col(text).alias("text"))
    written = _non_blank_lines(F.split("text", "\n"))
    hashes = F.array_distinct(F.transform(written, lambda line: F.xxhash64(line)))
    pages = pages.select("host", F.xxhash64("text"), hashes.alias("hashes")).distinct()
    # A plain explode would push a filter below the shuffle, which hashes every line once more.
    counts = (
        pages.select("host", F.explode_outer("hashes").alias("line_hash"))
        .filter(F.col("line_hash").isNotNull())
        .groupBy("host", "line_hash")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= min_pages)
    )
    ratio = (F.col("pages") / F.col("count")).alias("ratio")
    return (
        join_lookup(counts, pages.groupBy("host").count(), ["host"], "inner")
        .select("host", "line_hash", "pages", ratio)
        .filter(F.col("ratio") > max_ratio)
    )


def remove_boilerplate(
    pages: DataFrame,
    host: Column | str,
    text: str = "text",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    max_shared: float = MAX_SHARED,
) -> DataFrame:
    """Every row, with its host's `boilerplate_lines` taken out of its text wherever they occur.

    A text stays whole if more than `max_shared` of its characters are in sentences that are as
    frequent as boilerplate. A line's end also ends a sentence, and blank ones do not count.

    The columns `n_lines` (before) and `n_removed_lines` are added, replacing any of those names. A
    null text stays null and has no lines.
    """

    def listed(content: Column, name: str) -> DataFrame:
        texts = pages.select(_host_key(host).alias("host"), content.alias("text"))
        found = boilerplate_lines(texts, "host", "text", max_ratio, min_pages)
        return found.groupBy("host").agg(
            F.sort_array(F.collect_list("line_hash")).alias(name)
        )

    frequent = listed(_line_per_sentence(F.col(text)), "frequent")
    lists = materialize(listed(F.col(text), "unwanted").join(frequent, "host"))
    kept = F.filter(
        "lines",
        lambda line: ~_sorted_array_contains(F.col("unwanted"), F.xxhash64(line)),
    )
    shortened = F.array_size("kept") < F.array_size("lines")
    copied = _shared(F.col(ROW)[text], F.col("frequent")) > max_shared
    rows = (
        join_lookup(
            pack_row(pages, host=_host_key(host)), with_join_hint(lists), ["host"]
        )
        .withColumn("lines", F.split(F.col(ROW)[text], "\n"))
        .withColumn("kept", kept)
        .withColumn(
            "kept", F.when(shortened & copied, F.col("lines")).otherwise(F.col("kept"))
        )
    )
    before, after = (
        F.zeroifnull(F.array_size(name)).cast("long") for name in ("lines", "kept")
    )
    return unpack_row(
        rows,
        **{text: F.array_join("kept", "\n")},
        n_lines=before,
        n_removed_lines=before - after,
    )


def _host_key(host: Column | str) -> Column:
    return F.coalesce(
        (F.col(host) if isinstance(host, str) else host).cast("string"), F.lit("")
    )


def _non_blank_lines(lines: Column) -> Column:
    return F.filter(lines, lambda line: F.btrim(line, F.lit(" \t\r")) != "")


def _line_per_sentence(text: Column) -> Column:
    return F.regexp_replace(text, "[.!?] |[。！？]", "$0\n")


def _shared(text: Column, frequent: Column) -> Column:
    """The share of a text's characters that are in sentences whose hash is `frequent`."""
    sentences = _non_blank_lines(F.split(_line_per_sentence(text), "\n"))
    repeated = F.filter(
        sentences,
        lambda sentence: _sorted_array_contains(frequent, F.xxhash64(sentence)),
    )
    return F.try_divide(
        *[F.length(F.array_join(part, "")) for part in (repeated, sentences)]
    )


def _sorted_array_contains(ascending: Column, value: Column) -> Column:
    """Whether a sorted array has `value`, by bisection. Near copies of a long page make it long."""

    def advance(at: Column, bit: Column) -> Column:
        further = at + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(ascending, further) <= value, further).otherwise(at)

    bits = F.sequence(F.ceil(F.log2(F.array_size(ascending))).cast("int"), F.lit(0))
    return F.get(ascending, F.aggregate(bits, F.lit(0), advance)).eqNullSafe(value)
