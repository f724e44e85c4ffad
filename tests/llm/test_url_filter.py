"""Tests for URL lists and rule mining against reference implementations. All non-sample URLs are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col, sort_array

from lensgraft.llm import queries, url_filter
from lensgraft.llm.url_filter import (
    MiningSettings,
    classify_urls,
    mine_rules,
    url_tokens,
)
from lensgraft.llm.url_lists import create_url_rules
from tests.llm.support import create_df, random_text
from tests.support.compare import assert_same_rows, get_physical_plan

# A URL is blocked only if it contains both tokens, "free" and "bets".
LABELLED_URLS = [
    (
        f"http://{host}.test/{topic}/{i}",
        "block" if (host, topic) == ("free", "bets") else "allow",
    )
    for host in ("free", "news", "shop")
    for topic in ("bets", "books")
    for i in range(5)
]
TRACKING_PARAMS = "?utm_source=feed&utm_medium=email&utm_campaign=spring&ref=home"


def test_url_list_takes_precedence_over_mined_rules(spark):
    expected = [
        (
            "https://Sub.EXAMPLE.org/es/x?y=/en",
            "sub.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        (
            "https://example.org/en/19#a",
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        ("https://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("https://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("https://example.org?to=x://b.com/de/", "example.org", "", None, "allow"),
        ("https://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
        ("://É\n.com/de/", "É\n.com", "/de/", "com/de/", "block"),
        ("http://free.org/bets", "free.org", "/bets", "org/", "allow"),
        *[("http://my-free.site/9/Bets", "my-free.site", "/9/Bets", None, "block")] * 2,
        (
            f"http://{'a.' * 20_000}com/fr/",
            f"{'a.' * 20_000}com",
            "/fr/",
            "com/fr/",
            "allow",
        ),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = create_df(
        spark,
        [(url, "old", "mine") for url, *_ in expected],
        "url string, host string, _url string",
    )
    labelled_df = create_df(
        spark,
        [*LABELLED_URLS, (None, "block"), ("http://x.test/", None)],
        "url string, verdict string",
    )
    classified_df = classify_urls(
        pages_df, create_url_rules(spark, queries.URL_RULES), labelled_df
    ).where("_url = 'mine'")
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"), expected
    )


def test_mined_rules_match_brute_force(spark):
    rows = [
        *LABELLED_URLS,
        *LABELLED_URLS[:3] * 50,
        ("http://news.test/books/9", "block"),
        ("http://free.test/bets/9", "allow"),
    ]
    labelled_df = create_df(spark, rows, "url string, verdict string")
    examples = (
        labelled_df.distinct()
        .select(sort_array(url_tokens(col("url"))), "verdict")
        .collect()
    )
    counts = Counter(
        (itemset, label)
        for tokens, label in examples
        for n in (1, 2, 3)
        for itemset in combinations(tokens, n)
    )
    frequent_rules = [rule for rule in counts if counts[rule] >= 5]
    confidences = {
        rule: counts[rule] / (counts[rule[0], "allow"] + counts[rule[0], "block"])
        for rule in frequent_rules
    }
    expected = [
        (list(tokens), verdict, counts[tokens, verdict] / len(examples), confidence)
        for (tokens, verdict), confidence in confidences.items()
        if confidence >= 0.8
        and all(
            confidences[subset, verdict] < confidence
            for n in range(1, len(tokens))
            for subset in combinations(tokens, n)
        )
    ]
    assert (["host:free", "path:bets"], "block", 5 / 32, 5 / 6) in expected
    rules_df = mine_rules(
        labelled_df, MiningSettings(min_support=5 / 32, min_confidence=0.8)
    )
    assert_same_rows(rules_df.withColumn("tokens", sort_array("tokens")), expected)


def test_shared_long_path_does_not_cause_itemset_explosion(spark):
    rows = [(f"http://spam.test/{random_text(60, 0)}/{i}", "block") for i in range(20)]
    rules_df = mine_rules(
        create_df(spark, rows + LABELLED_URLS, "url string, verdict string")
    )
    assert rules_df.where("verdict = 'block' and support = 0.4").count() == len(
        {"spam", *random_text(60, 0).split()}
    )


def test_mines_rule_despite_tracking_parameters(spark):
    labelled_df = create_df(
        spark,
        [(url + TRACKING_PARAMS, verdict) for url, verdict in LABELLED_URLS],
        "url string, verdict string",
    )
    block_rules_df = mine_rules(labelled_df).where("verdict = 'block'")
    assert_same_rows(
        block_rules_df, [(["host:free", "path:bets"], "block", 5 / 30, 1.0)]
    )


@pytest.mark.parametrize("width", [0, 99], ids=["grown", "fp-growth"])
def test_mined_rules_match_brute_force_for_long_urls(spark, monkeypatch, width):
    monkeypatch.setattr(url_filter, "FP_GROWTH_WIDTH", width)
    rng, rows = random.Random(0), []
    for i in range(80):
        path = [part for part in ("a/b", "c/d/e", *"fghijk") if rng.random() < 0.8]
        is_blocked = ({"a/b", "c/d/e", "f"} <= set(path)) != (rng.random() < 0.1)
        rows.append(
            (
                f"http://site.test/{'/'.join(path)}/{i}",
                "block" if is_blocked else "allow",
            )
        )
    labelled_df = create_df(spark, rows, "url string, verdict string")
    examples = labelled_df.select(
        sort_array(url_tokens(col("url"))), "verdict"
    ).collect()

    def get_subsets(tokens):
        return [
            subset
            for n in range(1, len(tokens) + 1)
            for subset in combinations(tokens, n)
        ]

    counts = Counter(
        (itemset, label)
        for tokens, label in examples
        for itemset in get_subsets(tokens)
    )
    confidences = {
        rule: counts[rule] / (counts[rule[0], "allow"] + counts[rule[0], "block"])
        for rule in counts
    }
    token_counts = Counter(token for tokens, _ in examples for token in tokens)
    expected = [
        (
            sorted(tokens, key=token_counts.get),
            verdict,
            counts[tokens, verdict] / len(rows),
            confidence,
        )
        for (tokens, verdict), confidence in confidences.items()
        if counts[tokens, verdict] >= 3
        and confidence >= 0.9
        and all(
            confidences[subset, verdict] < confidence
            for subset in get_subsets(tokens)[:-1]
        )
    ]
    assert (
        max(len(tokens) for tokens, _ in examples) == 13
        and max(len(rule[0]) for rule in expected) > 3
    )
    assert_same_rows(mine_rules(labelled_df), expected)


def test_handles_empty_pages_and_empty_rule_list(spark):
    assert classify_urls(
        create_df(spark, [], "url string"), create_url_rules(spark, {})
    ).isEmpty()


def test_url_verdicts_match_reference_on_sample(spark, sample):
    result_df = queries.url_verdicts(spark, sample.folder)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))
    rows_by_id = {row.page_id: row for row in result_df.collect()}
    assert len(rows_by_id) == len(sample.rows("pages"))
    for page in sample.rows("pages"):
        host, path = next(
            iter(re.findall("://([^/?#]*)([^?#]*)", page["url"] or "")), ("", "")
        )
        parsed_rules = {rule: rule.split("/", 1) for rule in queries.URL_RULES}
        host_matches = [
            rule
            for rule in parsed_rules
            if f".{host}".endswith(f".{parsed_rules[rule][0]}")
        ]
        matching_rules = [
            rule
            for rule in host_matches
            if path.startswith(f"/{parsed_rules[rule][1]}")
        ]
        rule, row = (
            max(matching_rules, key=len, default=None),
            rows_by_id[page["page_id"]],
        )
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert (
            row.verdict == queries.URL_RULES[rule]
            if rule
            else row.verdict == "allow" or row.confidence >= 0.9
        )
    assert any(row.verdict == "block" and not row.rule for row in rows_by_id.values())
