"""Classify URLs with policy rules, falling back to association rules mined from labelled URLs."""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pacelake.llm.corpus import pack_passthrough_columns, unpack_passthrough_columns
from pacelake.operators.joins import broadcast_if_small, lookup
from pacelake.storage import create_local_df
from pacelake.workspace import write_and_read_back

VERDICTS = ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_MINED_RULES_SCHEMA = "tokens array<string>, verdict string, support double, confidence double, rarest string"


class PolicyRule(NamedTuple):
    """A rule that matches URLs on ``host`` or any subdomain whose path starts with ``path``."""

    host: str
    path: str
    verdict: str


def create_policy_rules_df(
    spark: SparkSession, rules: Sequence[PolicyRule]
) -> DataFrame:
    """Create a DataFrame from a short list of rules. Large rule sets should be read from a file."""
    return create_local_df(spark, rules, "host string, path string, verdict string")


def classify_urls(
    pages: DataFrame,
    policy_rules: DataFrame,
    mined_rules: DataFrame | None = None,
    default: str = ALLOW,
) -> DataFrame:
    """Add ``host``, ``path``, the matching policy ``rule``, the ``verdict``, and any ``mined_rule`` that decided it.

    ``policy_rules`` has ``host``, ``path`` and ``verdict`` columns. The longest matching rule takes precedence,
    with ties broken by longer host, then in favour of block. Mined rules are the fallback, ranked by confidence,
    then support, then in favour of block. URLs that match no rule get the ``default`` verdict.

    A URL that is null or lacks ``://`` has an empty host and path. Duplicate rows are preserved, but each
    distinct URL is matched only once. Other columns pass through unless an output column replaces them.
    Empty input returns an empty DataFrame.
    """
    packed_pages = pages.select(
        F.coalesce("url", F.lit("")).alias("url"), pack_passthrough_columns(pages)
    )
    urls = packed_pages.select("url").distinct()
    mined_rules = (
        create_local_df(pages.sparkSession, [], _MINED_RULES_SCHEMA)
        if mined_rules is None
        else mined_rules
    )
    joined = lookup(
        lookup(packed_pages, _find_best_policy_rule(urls, policy_rules), ["url"]),
        _find_best_mined_rule(urls, mined_rules),
        ["url"],
    )
    fallback_rule = F.when(F.col("listed").isNull(), F.col("mined"))
    return unpack_passthrough_columns(
        joined,
        host=_extract_host(),
        path=_path(),
        rule=F.col("listed.rule"),
        verdict=F.coalesce("listed.verdict", "mined.verdict", F.lit(default)),
        mined_rule=fallback_rule["rule"],
        confidence=fallback_rule["confidence"],
    )


def mine_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.01,
    min_confidence: float = 0.9,
    min_urls: int = 5,
    tree_depth: int = 12,
) -> DataFrame:
    """Mine association rules that predict a ``verdict`` from ``url`` tokens, using FP-growth.

    A rule must hold for at least a ``min_support`` fraction of the distinct labelled URLs and at least ``min_urls``.
    Confidence uses Laplace smoothing. A rule is pruned unless it is more confident than every rule formed by
    removing one token. Returns ``tokens``, ``verdict``, ``support``, ``confidence`` and the ``rarest`` token.

    FP-growth enumerates all 2 ** n subsets of a URL's n frequent tokens, so URLs with more than ``tree_depth``
    of them use a level-wise search with early pruning instead. ``tree_depth`` does not affect the result.
    Rows with a null URL or an unknown verdict are ignored, and empty input produces no rules.
    """
    valid_urls = labelled_urls.select("url", "verdict").filter(
        F.col("url").isNotNull() & F.col("verdict").isin(*VERDICTS)
    )
    examples = write_and_read_back(valid_urls.distinct())
    num_examples = examples.count()
    min_count = max(min_urls, math.ceil(min_support * num_examples), 1)

    postings = examples.select("url", "verdict", F.explode(url_tokens()).alias("token"))
    frequent_tokens = write_and_read_back(
        postings.groupBy("token").count().filter(F.col("count") >= min_count)
    )
    baskets = write_and_read_back(
        lookup(postings, broadcast_if_small(frequent_tokens), ["token"], "inner")
        .groupBy("url", "verdict")
        .agg(F.sort_array(F.collect_list("token")).alias("own"))
        .drop("url")
    )
    basket_counts = write_and_read_back(
        baskets.groupBy("own").agg(
            *[
                F.count_if(F.col("verdict") == verdict).alias(verdict)
                for verdict in VERDICTS
            ]
        )
    )
    support_filter = partial(
        _filter_by_support, basket_counts, frequent_tokens, min_count
    )
    exceeds_depth = F.size("own") > tree_depth
    itemset_dfs = [
        support_filter(
            _mine_itemsets_fp_growth(baskets.filter(~exceeds_depth), min_count)
        ),
        *_mine_itemsets_by_level(basket_counts.filter(exceeds_depth), support_filter),
    ]
    itemset_counts = reduce(DataFrame.unionByName, itemset_dfs).distinct()
    rules = _select_minimal_confident_rules(itemset_counts, min_confidence).filter(
        F.col("hits") >= min_count
    )
    return write_and_read_back(
        rules.select(
            "tokens",
            "verdict",
            (F.col("hits") / num_examples).alias("support"),
            "confidence",
            "rarest",
        )
    )


def url_tokens() -> Column:
    """Tokenize ``url`` into distinct words prefixed by URL component, e.g. ``host:casino``. Numbers are excluded."""

    def tokenize(component: str, text: Column) -> Column:
        words = F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{component}:"), word))

    query = F.regexp_extract("url", _URL_PARTS_PATTERN, 3)
    return F.array_distinct(
        F.concat(
            tokenize("host", _extract_host()),
            tokenize("path", _path()),
            tokenize("query", query),
        )
    )


def _extract_host() -> Column:
    return _ascii_lower(F.regexp_extract("url", _URL_PARTS_PATTERN, 1))


def _path() -> Column:
    return F.regexp_extract("url", _URL_PARTS_PATTERN, 2)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def _find_best_policy_rule(urls: DataFrame, policy_rules: DataFrame) -> DataFrame:
    """Find each URL's best policy rule with an equi-join on host suffixes, up to the maximum rule domain depth."""
    rules = policy_rules.select(
        _ascii_lower(F.col("host")).alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
        "verdict",
    ).dropna()
    max_depth = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    domains = F.array_distinct(
        F.array(
            *[
                F.substring_index("host", ".", -depth)
                for depth in range(1, max_depth + 1)
            ]
        )
    )
    url_domains = urls.select(
        "url", _extract_host().alias("host"), _path().alias("path")
    ).withColumn("domain", F.explode(domains))
    matches = lookup(
        url_domains,
        broadcast_if_small(rules),
        ["domain"],
        "inner",
        F.startswith("path", "prefix"),
    )
    rule = F.concat("domain", "prefix")
    priority = F.struct(
        F.length(rule), F.length("domain"), "verdict", rule.alias("rule")
    )
    return matches.groupBy("url").agg(F.max(priority).alias("listed"))


def _find_best_mined_rule(urls: DataFrame, mined_rules: DataFrame) -> DataFrame:
    priority = F.struct("confidence", "support", "verdict", "rule")
    return (
        _match_rules(urls.withColumn("own", url_tokens()), mined_rules)
        .groupBy("url")
        .agg(F.max(priority).alias("mined"))
    )


def _match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join rows to rules whose tokens are a subset of ``own``, using an inverted index on each rule's rarest token."""
    index = rules.withColumn("rule", F.array_join("tokens", " ")).drop("tokens")
    has_all_tokens = F.size(F.array_except(F.split("rule", " "), "own")) == 0
    return lookup(
        df.withColumn("rarest", F.explode("own")),
        broadcast_if_small(index),
        ["rarest"],
        "inner",
        has_all_tokens,
    )


def _filter_by_support(
    kinds: DataFrame, frequent: DataFrame, needed: int, combinations: DataFrame
) -> DataFrame:
    """Return the itemsets found in at least ``needed`` URLs with the same verdict, with counts per verdict.

    ``kinds`` holds verdict counts per distinct basket, so URLs that differ only in rare tokens are matched once.
    """
    postings = lookup(
        combinations.withColumn("token", F.explode("tokens")),
        frequent,
        ["token"],
        "inner",
    )
    indexed_itemsets = write_and_read_back(
        postings.groupBy("tokens").agg(
            F.min_by("token", F.struct("count", "token")).alias("rarest")
        )
    )
    return write_and_read_back(
        _match_rules(kinds, indexed_itemsets)
        .groupBy(F.split("rule", " ").alias("tokens"), "rarest")
        .agg(*[F.sum(verdict).alias(verdict) for verdict in VERDICTS])
        .filter(F.greatest(*VERDICTS) >= needed)
    )


def _mine_itemsets_fp_growth(baskets: DataFrame, needed: int) -> DataFrame:
    """Use FP-growth to find the itemsets that occur in at least ``needed`` baskets with the same verdict."""
    spark = baskets.sparkSession
    num_baskets = baskets.count()
    if num_baskets < needed:
        return create_local_df(spark, [], "tokens array<string>")
    fp_growth = FPGrowth(
        minSupport=(needed - 0.5) / num_baskets,
        numPartitions=spark.sparkContext.defaultParallelism,
    )
    itemsets = fp_growth.fit(
        baskets.select(F.array_append("own", F.col("verdict")).alias("items"))
    ).freqItemsets
    verdicts = F.lit(list(VERDICTS))
    tokens = F.array_sort(F.array_except("items", verdicts))
    return itemsets.filter(F.arrays_overlap("items", verdicts)).select(
        tokens.alias("tokens")
    )


def _mine_itemsets_by_level(
    kinds: DataFrame, support_filter: Callable[[DataFrame], DataFrame]
) -> Iterator[DataFrame]:
    """Yield candidate itemsets from these baskets with their verdict counts, in order of increasing size.

    Extending an itemset cannot raise its confidence if all its URLs share a verdict, or if the added token
    excludes no URL. Both conditions also hold for every superset, so those branches are pruned.
    """
    if kinds.isEmpty():
        return
    itemsets = support_filter(
        kinds.select(
            F.explode(F.transform("own", lambda token: F.array(token))).alias("tokens")
        )
    )
    while not itemsets.isEmpty():
        yield itemsets
        impure_itemsets = itemsets.filter(F.least(*VERDICTS) > 0)
        candidates = (
            _match_rules(kinds, impure_itemsets.select("tokens", "rarest"))
            .select(
                F.split("rule", " ").alias("tokens"), F.explode("own").alias("token")
            )
            .filter(F.col("token") > F.array_max("tokens"))
            .select(F.array_append("tokens", F.col("token")).alias("tokens"))
        )
        subset_counts = impure_itemsets.select(
            F.col("tokens").alias("shorter"), _total_url_count().alias("wider_cases")
        )
        itemsets = write_and_read_back(
            support_filter(candidates.distinct())
            .withColumn("shorter", _explode_immediate_subsets())
            .transform(
                lookup,
                subset_counts,
                ["shorter"],
                "inner",
                _total_url_count() < F.col("wider_cases"),
            )
            .groupBy(*itemsets.columns)
            .count()
            .filter(F.col("count") == F.size("tokens"))
            .drop("count")
        )


def _select_minimal_confident_rules(
    itemset_counts: DataFrame, min_confidence: float
) -> DataFrame:
    confident_rules = (
        itemset_counts.withColumn("cases", _total_url_count())
        .unpivot(["tokens", "rarest", "cases"], list(VERDICTS), "verdict", "hits")
        .withColumn("confidence", (F.col("hits") + 1) / (F.col("cases") + 2))
        .filter(F.col("confidence") >= min_confidence)
    )
    subset_rules = confident_rules.select("tokens", "verdict", "confidence").toDF(
        "shorter", "verdict", "rival"
    )
    return (
        lookup(
            confident_rules.withColumn("shorter", _explode_immediate_subsets()),
            subset_rules,
            ["shorter", "verdict"],
        )
        .groupBy(*confident_rules.columns)
        .agg(F.max("rival").alias("rival"))
        .filter(F.col("confidence") > F.coalesce("rival", F.lit(0)))
    )


def _total_url_count() -> Column:
    return F.col(ALLOW) + F.col(BLOCK)


def _explode_immediate_subsets() -> Column:
    return F.explode(
        F.transform("tokens", lambda token: F.array_except("tokens", F.array(token)))
    )
