"""URL filtering with allow and block rules, each indexed by its rarest literal token.

Every rule compiles to a regular expression, but a URL is only matched against the few rules indexed
under its tokens. The cost per URL is therefore about the same for millions of rules as for five.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.llm.frames import ascii_lower, pack_row, unpack_row
from sojourn.operators.keyed import join_lookup, with_join_hint
from sojourn.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "action string, host string, path string"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_TOKEN = r"[A-Za-z0-9]+"
# A rule token is literal only if no adjacent wildcard could extend it in the URL.
_LITERAL_TOKEN = r"(?<![A-Za-z0-9*])[A-Za-z0-9]++(?!\*)"
# Catch-all token added to every URL, used to index rules that have no literal token.
_ANY_URL = ""


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, url: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add `host`, `path`, the matched `rule` and `verdict`, replacing columns of the same name.

    `rules` has an `action` (allow or block), a `host` and a `path`, where `*` is a wildcard. A rule
    matches its host and all subdomains if its path is a prefix of the URL's path. The longest
    matching rule wins; ties go to block rules, then to the lexicographically greatest rule.
    If no rule matches, `rule` is null and the verdict is `default`.

    The host runs from the first `://` to the next `/`, `?` or `#` and is ASCII-lowercased. The path
    follows it, up to `?` or `#`. Both are empty if the URL is null or has no `://`. Rules with a
    null host or an unknown action are ignored, and a null path matches every path. Rules are
    deduplicated, while duplicate input rows each get a verdict.
    """
    host, path = (
        F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, n), F.lit("")) for n in (1, 2)
    )
    packed_df = pack_row(pages, host=ascii_lower(host), path=path)
    host_path = F.concat("host", "path")
    tokens = F.array_union(_tokens(host_path, _TOKEN), F.lit([_ANY_URL]))
    url_tokens_df = (
        packed_df.select("host", "path")
        .distinct()
        .withColumn("token", F.explode(tokens))
    )

    rule_index_df = materialize(index_rules(rules, url_tokens_df))
    priority = F.struct(F.length("rule"), F.col("action") == BLOCK, "rule", "action")
    decisions_df = (
        url_tokens_df.join(with_join_hint(rule_index_df), "token")
        .filter(F.regexp_like(host_path, "pattern"))
        .groupBy("host", "path")
        .agg(F.max(priority).alias("decision"))
    )
    return unpack_row(
        join_lookup(packed_df, decisions_df, ["host", "path"]),
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("decision.rule"),
        verdict=F.coalesce("decision.action", F.lit(default)),
    )


def index_rules(rules: DataFrame, url_tokens_df: DataFrame) -> DataFrame:
    """Index each `rule`, with its `action` and `pattern`, by its rarest token in `url_tokens_df`."""
    host = ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    pattern = F.concat(
        F.lit(r"(?s)\A(?:[^/]*\.)?"),
        _glob_to_regex(host, "[^/]*"),
        F.lit("(?![^/])"),
        _glob_to_regex(path, ".*"),
    )
    rule_tokens_df = (
        rules.filter(F.col("action").isin(ALLOW, BLOCK) & host.isNotNull())
        .select("action", F.concat(host, path).alias("rule"), pattern.alias("pattern"))
        .withColumn(
            "token",
            F.explode_outer(_tokens(F.concat("rule", F.lit("*")), _LITERAL_TOKEN)),
        )
        .fillna(_ANY_URL, "token")
    )
    token_counts_df = join_lookup(
        rule_tokens_df, url_tokens_df.groupBy("token").count(), ["token"]
    )
    rarest_token = F.min_by("token", F.struct(F.zeroifnull("count"), "token"))
    return token_counts_df.groupBy("action", "rule", "pattern").agg(
        rarest_token.alias("token")
    )


def _tokens(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _glob_to_regex(text: Column, wildcard: str) -> Column:
    """Convert `text` to a regex, escaping literals and replacing runs of `*` with `wildcard`."""
    escaped = F.regexp_replace(text, r"[\p{Punct}&&[^*]]", r"\\$0")
    return F.regexp_replace(escaped, r"\*+", wildcard)
