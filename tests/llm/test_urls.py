"""Tests for URL classification and rule mining. All URLs are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from pacelake.llm.corpus import read_table
from pacelake.llm.queries import URL_POLICY, url_verdicts
from pacelake.llm.urls import (
    classify_urls,
    create_policy_rules_df,
    mine_rules,
    url_tokens,
)
from tests.llm.texts import collect_records, generate_words
from tests.support import get_data_dir, collect_sorted_rows, create_df

PAGES = "page_id bigint, url string"
LABELLED = "url string, verdict string"


def by_brute_force(url):
    parts = re.match(r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2])
    host = parts[1].encode().lower().decode()
    path = parts[2]
    matching_rules = [
        rule
        for rule in URL_POLICY
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    longest_match = max(
        matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
    )
    return (
        host,
        path,
        longest_match and longest_match.host + longest_match.path,
        longest_match.verdict if longest_match else "allow",
    )


def make_labelled_urls():
    """Return labelled URLs that are blocked only if the host contains ``free`` and the path contains ``spins``."""
    host_page_pairs = [
        (host, page) for host in ("free", "shop") for page in ("spins", "news")
    ]
    return [
        (
            f"https://{host}.test/{page}/{i}",
            "block" if (host, page) == ("free", "spins") else "allow",
        )
        for host, page in host_page_pairs
        for i in range(20)
    ]


def test_policy_rules_match_brute_force_on_edge_case_urls(spark):
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "http://org/",
        "http://example.org",
        "http://WWW.Example.ORG/es/1?a#b",
    ]
    urls += [
        "http://notexample.org/es/",
        "http://example.org/ES/",
        "http://example.org/en/12",
        "http://a.com:80/de/",
    ]
    urls += [
        "http://a.com?/de/",
        "x://É.com/de/\n?",
        "http://a.net/?u=http://b.com/de/",
        "http://a.com./de/",
    ]
    urls += [
        f"http://{'a.' * 20_000}com/fr/{'b/' * 20_000}",
        "http://a.com/de/",
        "http://a.com/de/",
    ]
    pages_df = create_df(spark, list(enumerate(urls)), PAGES).withColumns(
        dict.fromkeys(["host", "mined", "carried"], F.lit(7))
    )
    results = collect_records(
        classify_urls(pages_df, create_policy_rules_df(spark, URL_POLICY)), "page_id"
    )
    assert [
        (row["host"], row["path"], row["rule"], row["verdict"]) for row in results
    ] == list(map(by_brute_force, urls))
    assert all(row["mined"] == row["carried"] == 7 for row in results)


def test_mined_rules_match_brute_force_and_classify_unseen_urls(spark):
    labelled_df = create_df(
        spark,
        [*make_labelled_urls() * 2, (None, "block"), ("http://a.test/", None)],
        LABELLED,
    )
    mined_rules_df = mine_rules(labelled_df)

    baskets = collect_sorted_rows(
        create_df(spark, make_labelled_urls(), LABELLED).select(
            F.array_sort(url_tokens()), "verdict"
        )
    )

    def compute_confidence(itemset, verdict):
        verdicts = [label for basket, label in baskets if set(itemset) <= set(basket)]
        return (verdicts.count(verdict) + 1) / (len(verdicts) + 2)

    candidates = {
        (itemset, label)
        for basket, label in baskets
        for size in (1, 2, 3)
        for itemset in combinations(basket, size)
    }
    assert collect_sorted_rows(
        mined_rules_df, "tokens", "verdict", "confidence"
    ) == sorted(
        (
            (list(itemset), verdict, compute_confidence(itemset, verdict))
            for itemset, verdict in candidates
            if compute_confidence(itemset, verdict) >= 0.9
            if all(
                compute_confidence(subset, verdict)
                < compute_confidence(itemset, verdict)
                for subset in combinations(itemset, len(itemset) - 1)
            )
        ),
        key=lambda rule: repr(rule[0]),
    )

    urls = [
        "http://m.FREE.example/spins",
        "http://free.example/news",
        "http://spins.example/free",
        "http://free.org/spins",
    ]
    result_df = classify_urls(
        create_df(spark, list(enumerate(urls)), PAGES),
        create_policy_rules_df(spark, URL_POLICY),
        mined_rules_df,
    )
    assert collect_sorted_rows(result_df, "page_id", "verdict", "mined_rule") == [
        (0, "block", "host:free path:spins"),
        (1, "allow", "path:news"),
        (2, "allow", None),
        (3, "allow", None),
    ]


def test_long_frequent_urls_are_counted_without_enumerating_itemsets(spark):
    long_url_rows = [
        (f"https://free.test/spins/{'/'.join(generate_words(1, 200))}/{i}", "allow")
        for i in range(20)
    ]
    mined_verdicts = collect_sorted_rows(
        mine_rules(create_df(spark, make_labelled_urls() + long_url_rows, LABELLED)),
        "verdict",
    )
    assert mined_verdicts and ("block",) not in mined_verdicts


def test_mines_rule_supported_only_by_long_urls(spark):
    padding = "/".join(generate_words(1, 60))
    long_url_rows = [
        (f"{url}/{padding}", verdict) for url, verdict in make_labelled_urls()
    ]
    mined_rules_df = mine_rules(create_df(spark, long_url_rows, LABELLED))
    assert collect_sorted_rows(
        mined_rules_df.filter("verdict = 'block'"), "tokens", "support"
    ) == [(["host:free", "path:spins"], 0.25)]


@pytest.mark.parametrize("tree_depth", [0, 4, 12])
def test_mined_rules_match_brute_force_at_any_tree_depth(spark, tree_depth):
    rng = random.Random(5)
    baskets = [[word for word in "abcdef" if rng.random() < 0.6] for _ in range(300)]
    verdicts = [
        "block" if {"a", "b", "c"} <= set(words) or rng.random() < 0.1 else "allow"
        for words in baskets
    ]
    support_counts = Counter(
        (itemset, verdict)
        for words, verdict in zip(baskets, verdicts)
        for size in range(1, 7)
        for itemset in combinations(words, size)
    )

    def compute_confidence(itemset, verdict):
        return (support_counts[itemset, verdict] + 1) / (
            support_counts[itemset, "allow"] + support_counts[itemset, "block"] + 2
        )

    expected = {
        (
            " ".join(f"path:{word}" for word in itemset),
            verdict,
            count / 300,
            compute_confidence(itemset, verdict),
        )
        for (itemset, verdict), count in support_counts.items()
        if count >= 5 and compute_confidence(itemset, verdict) >= 0.9
        if all(
            compute_confidence(subset, verdict) < compute_confidence(itemset, verdict)
            for subset in combinations(itemset, len(itemset) - 1)
        )
    }
    urls = [f"http://{i}/{'/'.join(words)}" for i, words in enumerate(baskets)]
    mined_rules_df = mine_rules(
        create_df(spark, list(zip(urls, verdicts)), LABELLED), tree_depth=tree_depth
    )
    assert sorted(
        collect_sorted_rows(
            mined_rules_df.select(
                F.array_join("tokens", " "), *mined_rules_df.columns[1:4]
            )
        )
    ) == sorted(expected)
    assert "path:a path:b path:c" in {rule[0] for rule in expected}


def test_empty_tables(spark):
    mined_rules_df = mine_rules(create_df(spark, [], LABELLED))
    assert (
        mined_rules_df.count()
        == classify_urls(
            create_df(spark, [], PAGES),
            create_policy_rules_df(spark, []),
            mined_rules_df,
        ).count()
        == 0
    )


def test_query_applies_policy_and_mined_rules(spark):
    data_dir = get_data_dir("sf0.1")
    pages = collect_records(
        read_table(spark, data_dir, "pages").drop("html"), "page_id"
    )
    results = collect_records(url_verdicts(spark, data_dir), "page_id")
    for page, row in zip(pages, results, strict=True):
        *expected_fields, expected_verdict = by_brute_force(page["url"])
        assert [row["host"], row["path"], row["rule"]] == expected_fields
        assert row["verdict"] == expected_verdict or row["mined_rule"]
    assert {row["verdict"] for row in results if row["mined_rule"]} == {
        "allow",
        "block",
    }
