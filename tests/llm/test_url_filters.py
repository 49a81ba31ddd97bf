"""Test that indexed URL rule matching gives the same verdicts as evaluating every rule."""

from __future__ import annotations

import random
import re

from sojourn.llm import queries, statements
from sojourn.llm.url_filters import RULE_SCHEMA, index_rules, apply_url_rules
from tests.llm.support import (
    assert_colliding_columns_preserved,
    assert_matches_sql,
    create_dataframe,
    with_colliding_columns,
)
from tests.support import rows, get_sample_folder

PAGES_SCHEMA = "page_id long, url string"
LONG_PATH = "/es/" + "x/" * 100_000

CASES = [
    (
        "http://WWW.Example.COM/en/a?b#c",
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    ("http://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", "block"),
    ("http://example.com/en", "example.com", "/en", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
    ("http://example.com", "example.com", "", None, "allow"),
    ("http://a.net?x=/es/", "a.net", "", None, "allow"),
    ("http://a.net:80/es/", "a.net:80", "/es/", None, "allow"),
    ("http://a.org/b.net/es/", "a.org", "/b.net/es/", None, "allow"),
    ("x?y://net/fr/\n://com/", "net", "/fr/\n://com/", "net/fr/", "block"),
    ("://É\n.NET/es/", "É\n.net", "/es/", "net/es/", "block"),
    (f"http://a.net{LONG_PATH}", "a.net", LONG_PATH, "net/es/", "block"),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    *[(None, "", "", None, "allow")] * 2,
]


def matches_rule(rule_host, rule_path, host, path):
    def wildcard_to_regex(pattern):
        return ".*".join(map(re.escape, pattern.split("*")))

    host_match = re.fullmatch(rf"(.*\.)?{wildcard_to_regex(rule_host)}", host)
    return host_match and re.match(wildcard_to_regex(rule_path), path)


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    ignored_rules = [
        (None, "com", "/en/abc"),
        ("maybe", "com", "/en/abc"),
        ("block", None, "/"),
    ]
    rules_df = with_colliding_columns(
        create_dataframe(spark, RULE_SCHEMA, queries.URL_RULES * 2 + ignored_rules),
        "rule",
        "pattern",
    )
    pages_df = create_dataframe(
        spark, PAGES_SCHEMA, [(None, case[0]) for case in CASES]
    )
    result_rows = apply_url_rules(
        with_colliding_columns(pages_df, "host", "Verdict"), rules_df
    ).collect()
    actual = [
        (row.url, row.host, row.path, row.rule, row.verdict) for row in result_rows
    ]
    assert sorted(actual, key=repr) == sorted(CASES, key=repr)
    assert_colliding_columns_preserved(result_rows)


def test_wildcard_rules_match_brute_force_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr("sojourn.operators.keyed.BROADCAST_BYTES", 0)
    rng = random.Random(6)

    def generate_text(parts, min_parts, max_parts):
        return "".join(rng.choices(parts, k=rng.randint(min_parts, max_parts)))

    host_parts = ["a", "b", "ab", ".", ".", "-"]
    path_parts = ["a", "B", "/", "+", "(", "\\"]
    rules = [
        (
            action,
            generate_text([*host_parts, "*"], 1, 3) + generate_text(host_parts, 1, 1),
            "/" + generate_text([*path_parts, "*"], 1, 3),
        )
        for action in ["allow", "block"] * 150
    ]
    addresses = [
        (generate_text(host_parts, 1, 6), "/" + generate_text(path_parts, 0, 5))
        for _ in range(500)
    ]
    expected = []
    for page_id, address in enumerate(addresses):
        matching_rules = [
            (len(h + p), action, h + p)
            for action, h, p in rules
            if matches_rule(h, p, *address)
        ]
        _, verdict, rule = max(matching_rules, default=(0, "block", None))
        expected.append((page_id, rule, verdict))
    assert 100 < sum(rule is not None for _, rule, _ in expected) < len(addresses)

    pages_df = create_dataframe(
        spark,
        PAGES_SCHEMA,
        [(n, f"http://{h}{p}") for n, (h, p) in enumerate(addresses)],
    )
    result_df = apply_url_rules(
        pages_df, create_dataframe(spark, RULE_SCHEMA, rules), default="block"
    )
    assert rows(result_df, "page_id", "rule", "verdict") == expected


def test_indexes_rule_by_rarest_complete_token(spark):
    tokens_df = create_dataframe(
        spark, "token string", [("com",)] * 3 + [("en",)] * 2 + [("shop",)]
    )
    rules = [
        ("block", "Shop.com", "/en/"),
        ("block", "ad*.com", "/en/x"),
        ("block", "*", None),
    ]
    assert rows(
        index_rules(create_dataframe(spark, RULE_SCHEMA, rules), tokens_df),
        "rule",
        "token",
    ) == [
        ("*", ""),
        ("ad*.com/en/x", "en"),
        ("shop.com/en/", "shop"),
    ]


def test_handles_empty_rules_or_pages(spark):
    pages_df = create_dataframe(spark, PAGES_SCHEMA, [(1, "http://a.net/es/")])
    rules_df = create_dataframe(spark, RULE_SCHEMA, [])
    assert rows(apply_url_rules(pages_df, rules_df), "rule", "verdict") == [
        (None, "allow")
    ]
    assert (
        rows(
            apply_url_rules(
                pages_df.limit(0),
                create_dataframe(spark, RULE_SCHEMA, queries.URL_RULES),
            )
        )
        == []
    )


def test_query_matches_reference_sql(spark):
    folder = get_sample_folder("sf0.01")
    assert_matches_sql(
        queries.url_verdicts(spark, folder), statements.URL_VERDICTS, folder
    )
