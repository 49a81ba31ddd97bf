"""Fuzzy matching of strings within an edit distance of one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.operators.keyed import SORT_MERGE


def match_within_one_edit(texts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Match each `text` to every dictionary `word` within one edit, with the distance as `edits`.

    Two strings are within one edit if and only if they share a single-wildcard pattern. Both sides
    are deduplicated before the join, so a pattern has at most one string per alphabet character.
    """
    return (
        _generate_wildcard_patterns(texts, "text")
        .join(
            _generate_wildcard_patterns(dictionary, "word").hint(SORT_MERGE), "pattern"
        )
        .select("text", "word")
        .distinct()
        .withColumn("edits", F.levenshtein("text", "word", 1).cast("long"))
        .filter(F.col("edits") >= 0)
    )


def _generate_wildcard_patterns(df: DataFrame, column: str) -> DataFrame:
    """Hash each distinct string with a wildcard before or replacing each character, or appended."""
    positions = F.explode(F.sequence(F.lit(0), 2 * F.length(column))).alias("blank")
    pattern = F.expr(
        f"xxhash64(left({column}, blank DIV 2), substr({column}, (blank + 3) DIV 2))"
    )
    return (
        df.select(column)
        .distinct()
        .select(column, positions)
        .select(column, pattern.alias("pattern"))
    )
