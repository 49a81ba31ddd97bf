"""Detect benchmark contamination with a prefix-filtered set join, using only Spark built-ins.

Each window of a benchmark item is represented as a set of word shingles with their offsets. A
document matches the window if it contains the entire set at a single alignment.

1. Scan the corpus once to build postings: the positions of shingles that occur in the benchmark.
2. Order shingles by posting count. Full containment of a set of size `n` requires an overlap of
   `n`, so the prefix has `n - n + 1` shingles: just the rarest. Only that shingle is joined.
3. The length filter drops documents shorter than the window, and the positional filter drops
   alignments where the window would extend past either end of the document.
4. Verify the remaining candidates: shingles covering the window must all have postings at their
   offsets. Shingles are compared as strings, so the result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.llm.frames import ascii_lower, explode_range, pack_row, unpack_row, utf8
from sojourn.operators.keyed import join_lookup, with_join_hint
from sojourn.storage.scratch import materialize

WINDOW_WORDS = 10
SHINGLE_WORDS = 4
# A word is a run of ASCII digits, ASCII letters and any non-ASCII characters.
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    text: str = "text",
) -> DataFrame:
    """Annotate each row of `docs` with its matches in `benchmark` (columns `item_id` and `text`).

    A window is `window_size` consecutive words of an item, or all of a shorter non-empty item.
    Matching is ASCII case-insensitive. Adds or overwrites the columns `n_words`, `hit_words` (the
    zero-based positions of words within a matched window) and `item_ids` (the ids of the matched
    items, as sorted strings).

    A null text has no words. Duplicate documents are each annotated, and item ids are
    deduplicated. An item with a null id contributes to `hit_words` but not to `item_ids`.
    """
    n_words = F.zeroifnull(F.regexp_count(text, F.lit(WORD))).cast("long")
    packed_docs = pack_row(docs, digest=_digest(text), n_words=n_words)
    packed_docs = join_lookup(
        packed_docs,
        with_join_hint(_find_matches(docs, benchmark, window_size, text)),
        ["digest"],
    )
    return unpack_row(
        packed_docs,
        n_words=F.col("n_words"),
        hit_words=F.coalesce("hit_words", F.array()),
        item_ids=F.coalesce("item_ids", F.array()),
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    text: str = "text",
) -> DataFrame:
    """Return the rows of `docs` for which `detect_contamination` finds no benchmark match."""
    contaminated = with_join_hint(
        _find_matches(docs, benchmark, window_size, text).select("digest")
    )
    return unpack_row(
        join_lookup(
            pack_row(docs, digest=_digest(text)), contaminated, ["digest"], "left_anti"
        )
    )


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(ascii_lower(text), F.lit(WORD), 0)


def _digest(text: str) -> Column:
    return F.sha2(utf8(text), 256)


def _word_ngram(start: str, count: str) -> Column:
    return F.concat_ws(" ", F.slice("words", F.col(start) + 1, F.col(count)))


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, window_size: int, text: str
) -> DataFrame:
    """Return `hit_words` and `item_ids` for each contaminated text, keyed by `digest`."""
    if window_size < 1:
        raise ValueError("a window needs at least one word")
    windows = _windows(benchmark, window_size)
    shingles = materialize(_shingles(windows))
    postings = materialize(_postings(docs, text, shingles))
    matches = _verify_candidates(
        _find_candidates(postings, shingles), postings, shingles
    )

    positions = F.sequence("start", F.col("start") + F.col("length") - 1)
    words_by_digest = matches.select(
        "digest", F.explode(positions).alias("word")
    ).groupBy("digest")
    matched_items = join_lookup(
        matches.select("digest", "window").distinct(), windows, ["window"], "inner"
    )
    return materialize(
        words_by_digest.agg(
            F.sort_array(F.collect_set("word")).alias("hit_words")
        ).join(
            matched_items.groupBy("digest").agg(
                F.sort_array(F.collect_set("item_id")).alias("item_ids")
            ),
            "digest",
        )
    )


def _windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Return the text of each distinct sliding `window` per `item_id`."""
    item_id = F.col("item_id").cast("string")
    return (
        benchmark.select(
            item_id.alias("item_id"), _tokenize(F.col("text")).alias("words")
        )
        .filter(F.array_size("words") > 0)
        .withColumn("length", F.least(F.array_size("words"), F.lit(window_size)))
        .withColumn("start", explode_range(F.array_size("words") - F.col("length") + 1))
        .select("item_id", _word_ngram("start", "length").alias("window"))
        .distinct()
    )


def _shingles(windows: DataFrame) -> DataFrame:
    """Explode each distinct `window` of `length` words into `shingle`, `width` and `offset`."""
    return (
        windows.select("window")
        .distinct()
        .withColumn("words", F.split("window", " "))
        .withColumn("length", F.array_size("words"))
        .withColumn("width", F.least("length", F.lit(SHINGLE_WORDS)))
        .withColumn("offset", explode_range(F.col("length") - F.col("width") + 1))
        .withColumn("shingle", _word_ngram("offset", "width"))
        .drop("words")
    )


def _postings(docs: DataFrame, text: str, shingles: DataFrame) -> DataFrame:
    """Return the positions of `shingles` in each distinct text, along with its `n_words`."""
    widths = shingles.agg(F.collect_set("width")).first()[0] or [SHINGLE_WORDS]
    ngrams = [F.slice("words", F.col("position") + 1, width) for width in widths]
    ngrams = [F.concat_ws(" ", ngram) for ngram in ngrams]
    benchmark_shingles = with_join_hint(shingles.select("shingle").distinct())
    # An inner explode would make Spark tokenize each text again to check that it is non-empty.
    return (
        docs.select(
            _digest(text).alias("digest"), _tokenize(F.col(text)).alias("words")
        )
        .select(
            "digest", "words", F.posexplode_outer("words").alias("position", "word")
        )
        .withColumn("shingle", F.explode(F.array(*ngrams)) if ngrams[1:] else ngrams[0])
        .select("digest", F.array_size("words").alias("n_words"), "position", "shingle")
        .join(benchmark_shingles, "shingle", "left_semi")
        .distinct()
    )


def _find_candidates(postings: DataFrame, shingles: DataFrame) -> DataFrame:
    """Find alignments where a text contains a window's rarest shingle and the window fits."""
    shingle_counts = join_lookup(
        shingles, postings.groupBy("shingle").count(), ["shingle"]
    )
    rarest = F.min(F.struct(F.zeroifnull("count"), "shingle", "offset")).alias("rarest")
    prefixes = shingle_counts.groupBy("window", "length").agg(rarest)
    prefixes = materialize(
        prefixes.select("window", "length", "rarest.shingle", "rarest.offset")
    )
    start = F.col("position") - F.col("offset")
    return (
        postings.join(with_join_hint(prefixes), "shingle")
        .filter(F.col("n_words") >= F.col("length"))
        .filter(start.between(0, F.col("n_words") - F.col("length")))
        .select("digest", "window", start.alias("start"))
    )


def _verify_candidates(
    candidates: DataFrame, postings: DataFrame, shingles: DataFrame
) -> DataFrame:
    """Keep the candidates where every word of the window matches at its expected position."""
    offset = F.col("offset")
    width = F.col("width")
    length = F.col("length")
    covering_shingles = shingles.filter(
        (offset % width == 0) | (offset == length - width)
    )
    return materialize(
        candidates.join(with_join_hint(covering_shingles), "window")
        .withColumn("position", F.col("start") + offset)
        .join(postings, ["digest", "position", "shingle"], "left_semi")
        .groupBy("digest", "window", "start", "length", "width")
        .count()
        .filter(F.col("count") == F.ceil(length / width))
        .select("digest", "window", "start", "length")
    )
