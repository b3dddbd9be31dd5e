"""Tests for URL filtering: mined rules against a brute-force reference, and allowlist/blocklist edge cases."""

import re
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest

from tallylake.llm.queries import LISTED_URL_RULES, label_urls, url_verdicts
from tallylake.llm.url_filter import MiningConfig, classify_urls, mine_rules
from tests.compare import assert_rows_equal
from tests.llm.corpus import pages, generate_words, sample, table


def create_labelled_urls_df(spark, rows):
    return table(spark, {"url": pa.string(), "unwanted": pa.bool_()}, rows)


def reference_rules(rows, least, confidence):
    tokens_by_url = {}
    for url, _ in rows:
        parts = zip(
            ("host", "path"), url.removeprefix("http://").split("/", 1), strict=True
        )
        tokens_by_url[url] = {
            f"{name}:{word}"
            for name, part in parts
            for word in re.findall("[a-z]+", part)
        }
    rules = {}
    for size in (1, 2, 3):
        for rule in combinations(sorted(set().union(*tokens_by_url.values())), size):
            labels = [
                unwanted
                for url, unwanted in rows
                if tokens_by_url[url].issuperset(rule)
            ]
            meets_thresholds = (
                sum(labels) >= least and sum(labels) / len(labels) >= confidence
            )
            if meets_thresholds and not any(
                set(existing_rule) < set(rule) for existing_rule in rules
            ):
                rules[rule] = sum(labels), sum(labels) / len(labels)
    return [(list(rule), *metrics) for rule, metrics in rules.items()]


def test_mined_rules_match_reference(spark, either_join):
    rng, rows = Random(0), []
    choices = (
        ["shop", "news", "casino", "blog"],
        ["com", "org"],
        ["free", "help", "win"],
    )
    for n in range(600):
        url = "http://{}.{}/{}/{}".format(*map(rng.choice, choices), n)
        unwanted = bool(re.search("casino|shop.*free|blog.org/win", url))
        rows.append((url, unwanted != (rng.random() < 0.03)))
    rules_df = mine_rules(
        create_labelled_urls_df(
            spark, [*rows, *rows[:50], (None, True), ("http://news.com/", None)]
        )
    )
    expected = reference_rules(rows, least=5, confidence=0.9)
    assert {len(rule) for rule, *_ in expected} == {1, 2, 3}
    assert_rows_equal(
        [
            (sorted(row.tokens), row.support, row.confidence)
            for row in rules_df.collect()
        ],
        expected,
    )

    expected_verdicts = {
        "https://CASINO.example/": "block",
        "http://my-shop.net/a/free": "block",
        "http://free.net/shop": "allow",
    }
    verdicts_df = classify_urls(
        pages(spark, enumerate([*expected_verdicts, "http://casino.com/"])),
        rules_df,
        LISTED_URL_RULES,
    )
    assert_rows_equal(
        verdicts_df.select("page_id", "verdict"),
        enumerate([*expected_verdicts.values(), "allow"]),
    )


def test_long_similar_urls_avoid_combinatorial_explosion_and_break_ties_deterministically(
    spark,
):
    path = "/".join(generate_words("path", 60))
    rules_df = mine_rules(
        create_labelled_urls_df(
            spark, [(f"http://h/{path}/{n}", True) for n in range(5)]
        )
    )
    assert_rows_equal(
        rules_df.select("tokens"),
        [(["host:h"],), *(([f"path:{word}"],) for word in set(path.split("/")))],
    )
    assert (
        classify_urls(pages(spark, [(1, f"http://h/{path}")]), rules_df)
        .first()
        .mined_rule
        == "host:h"
    )


@pytest.mark.parametrize(("short", "long"), [(0, 5), (2, 3), (3, 2)])
def test_finds_rule_with_support_split_between_short_and_long_urls(spark, short, long):
    filler = "/".join(generate_words("filler", 12))
    rows = [(f"http://h/free/win/{n}", True) for n in range(short)]
    rows += [(f"http://h/{filler}/free/win/{n}", True) for n in range(long)]
    rows += [
        (f"http://h/{word}/{n}", n < 5) for word in filler.split("/") for n in range(8)
    ]
    rows += [
        (f"http://h/{path}/{n}", False) for path in ("free", "win") for n in range(20)
    ]
    expected = reference_rules(rows, least=5, confidence=0.9)
    assert (["path:free", "path:win"], 5, 1.0) in expected
    rules_df = mine_rules(create_labelled_urls_df(spark, rows))
    assert_rows_equal(
        [
            (sorted(row.tokens), row.support, row.confidence)
            for row in rules_df.collect()
        ],
        expected,
    )


def test_rejects_invalid_mining_config():
    for kwargs in (
        {"min_count": 0},
        {"max_tokens": 0},
        {"min_confidence": 1.5},
        {"min_support": -1},
    ):
        with pytest.raises(ValueError):
            MiningConfig(**kwargs)


def test_listed_rules_handle_edge_case_urls(spark):
    long_path = "/" + "a/" * 200_000
    cases = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("http://example.com", "example.com", "", None, "allow"),
        (
            "http://Example.COM/en/?a#b",
            "example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        (
            "http://a.www.example.com/en/x",
            "a.www.example.com",
            "/en/x",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://awww.example.com/en/x",
            "awww.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        (
            "x://É.net/es/\nhttp://b.com/",
            "É.net",
            "/es/\nhttp://b.com/",
            "net/es/",
            "block",
        ),
        ("http://a.net:80/fr/", "a.net:80", "/fr/", None, "allow"),
        ("http://a.net?/fr/", "a.net", "", None, "allow"),
        (f"http://com{long_path}", "com", long_path, "com/", "allow"),
    ]
    rows = [*enumerate(cases), (None, cases[4]), (None, cases[4])]
    empty_rules_df = mine_rules(create_labelled_urls_df(spark, []))
    result_df = classify_urls(
        pages(spark, [(n, case[0]) for n, case in rows]),
        empty_rules_df,
        LISTED_URL_RULES,
    )
    assert_rows_equal(result_df, [(n, *case[1:], None, None) for n, case in rows])
    assert classify_urls(pages(spark, []), empty_rules_df).isEmpty()


def test_labels_join_on_doc_id_in_url_path_not_page_id(spark):
    schema = {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    labels_df = table(
        spark,
        schema,
        [(0, 1, 0), (1, 1, 1), (2, 0, 0), (2, 1, 0), (3, None, None), (None, 0, 1)],
    )
    expected = [
        ("http://a.org/en/1?page=0", True),
        ("http://a.org/1/0.html#2", False),
        ("http://a.org/en/2/", True),
        ("http://a.org/en/3", None),
        ("http://a.org/en/" + "9" * 30, None),
        ("http://1/", None),
        ("http://free-bets.org/en/0", True),
        (None, None),
    ]
    assert_rows_equal(
        label_urls(pages(spark, enumerate(url for url, _ in expected)), labels_df),
        expected,
    )


def test_mined_rules_block_only_unwanted_hosts_in_sample_pages(spark, large_dir):
    verdicts = url_verdicts(spark, large_dir).collect()
    assert_rows_equal(
        [row[:1] for row in verdicts], sample(large_dir, "pages", "page_id")
    )
    blocked_hosts = {
        row.host for row in verdicts if row.rule is None and row.verdict == "block"
    }
    assert blocked_hosts and all(
        re.search("ads|adult|bets|casino|pills|spam", host) for host in blocked_hosts
    )
