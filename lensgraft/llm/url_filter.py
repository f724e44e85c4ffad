"""URL filtering with association rules (Liu, Hsu and Ma, 1998). No Python runs on the executors.

A URL is tokenized into its top-level domain and the runs of letters in its host, path and query. FP-growth finds the
frequent itemsets among labelled URLs. An itemset becomes a rule if it predicts a verdict with the minimum support and
confidence, and with higher confidence than any of its subsets. An inverted index from tokens to rules then matches
the rules to URLs.

Every token is used, regardless of URL length. Tokens that occur in exactly the same URLs are mined as a single item. If
URLs still contain many frequent tokens, a level-wise search replaces FP-growth and produces the same rules.

A matching allowlist or blocklist rule overrides the mined rules. Unmatched URLs get the default verdict, as do null or
malformed URLs, which have no tokens. Mined rules are ranked by confidence, then support, then block over allow.
Every row is classified, including duplicates. No rules are mined without labels, and empty input returns no
rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    array_position,
    array_remove,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    expr,
    flatten,
    forall,
    get,
    inline,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substr,
    substring_index,
    transform,
    when,
    xxhash64,
)

from lensgraft.llm.documents import unique_column_name
from lensgraft.llm.staging import workspace
from lensgraft.llm.url_lists import ALLOW, extract_host, match_url_rules, extract_path
from lensgraft.operators.sizing import join_lookup
from lensgraft.session import materialize

# FP-growth enumerates all 2 ** n subsets of n frequently co-occurring tokens, so larger baskets use a pruned search.
FP_GROWTH_WIDTH = 10

_VERDICT_ITEM_PREFIX = "verdict:"


@dataclass(frozen=True)
class MiningSettings:
    """Thresholds an itemset must meet to become a rule.

    It must occur with its verdict in at least ``min_count`` distinct labelled URLs and a ``min_support`` fraction of
    them, and be correct for at least a ``min_confidence`` fraction of the URLs that contain it.
    """

    min_support: float = 0.005
    min_count: int = 3
    min_confidence: float = 0.9


def url_tokens(url: Column) -> Column:
    """Return the distinct tokens of a URL, such as ``tld:org``, ``host:blog``, ``path:es`` and ``query:ref``."""
    parts = {
        "tld": substring_index(extract_host(url), ".", -1),
        "host": regexp_extract(extract_host(url), r"(?s)^(.*)\.", 1),
        "path": extract_path(url),
        "query": regexp_extract(coalesce(url, lit("")), r"://[^?#]*\??([^#]*)", 1),
    }

    def tokenize(name, part):
        words = regexp_extract_all(lower(part), lit(r"\p{L}+"), 0)
        return transform(words, lambda word: concat(lit(f"{name}:"), word))

    return array_distinct(
        concat(*(tokenize(name, part) for name, part in parts.items()))
    )


def mine_rules(
    labelled_urls: DataFrame, settings: MiningSettings = MiningSettings()
) -> DataFrame:
    """Mine rules (``tokens``, ``verdict``, ``support``, ``confidence``) from rows of ``url`` and ``verdict``.

    A rule's tokens are sorted by ascending frequency. The input is deduplicated on URL and verdict.
    """
    deduplicated = labelled_urls.select("url", "verdict").dropna().distinct()
    examples = materialize(
        deduplicated.withColumn("url_tokens", url_tokens(col("url")))
    )
    n_examples = max(examples.count(), 1)
    min_freq = max(settings.min_count, settings.min_support * n_examples)

    occurrences = examples.select(
        "url", "verdict", explode("url_tokens").alias("token")
    )
    frequent_tokens = materialize(_find_frequent_tokens(occurrences, min_freq))
    by_url = join_lookup(occurrences, frequent_tokens.drop("twins"), ["token"]).groupBy(
        "url", "verdict"
    )
    baskets = materialize(
        by_url.agg(_collect_tokens_by_frequency())
        .drop("url")
        .toDF("label", "url_tokens")
    )
    basket_counts = materialize(baskets.groupBy("label", "url_tokens").count())
    if basket_counts.filter(size("url_tokens") > FP_GROWTH_WIDTH).isEmpty():
        rule_counts = _count_rule_outcomes(
            _match_rules(
                basket_counts,
                _mine_frequent_itemsets(baskets, frequent_tokens, min_freq),
            ),
            min_freq,
        )
    else:
        rule_counts = _grow_itemsets(basket_counts, min_freq)

    metrics = {
        "support": col("n_right") / n_examples,
        "confidence": expr("n_right / (n_right + n_wrong)"),
    }
    candidates = rule_counts.withColumns(metrics).drop("n_right", "n_wrong")
    rules = _prune_redundant_rules(
        materialize(candidates.filter(col("confidence") >= settings.min_confidence))
    )
    return _expand_equivalent_tokens(rules, frequent_tokens)


def classify_urls(
    pages: DataFrame,
    list_rules: DataFrame,
    labelled_urls: DataFrame | None = None,
    settings: MiningSettings = MiningSettings(),
    default: str = ALLOW,
    url_col: str = "url",
) -> DataFrame:
    """Add or replace ``host``, ``path``, the matching ``rule`` from ``list_rules``, ``verdict`` and the top mined rule.

    The mined rule is returned as ``mined_rule`` and ``confidence``. Rules are mined from ``labelled_urls`` (``url``,
    ``verdict``) or, if omitted, from the pages that ``list_rules`` matches, generalizing the list to unmatched pages.
    """
    join_key = unique_column_name(pages, "_url")
    match_col = unique_column_name(pages, "_facts")
    keyed_pages = pages.withColumn(join_key, coalesce(url_col, lit("")))
    urls = materialize(keyed_pages.select(col(join_key).alias("url")).distinct())
    list_matches = materialize(match_url_rules(urls, list_rules))
    mined_rules = mine_rules(
        list_matches if labelled_urls is None else labelled_urls, settings
    )

    priority = struct(
        "confidence", "support", "verdict", array_join("tokens", " ").alias("tokens")
    )
    mined_matches = _match_rules(
        urls.withColumn("url_tokens", url_tokens(col("url"))), mined_rules
    )
    best_mined = mined_matches.groupBy("url").agg(F.max(priority).alias("mined"))
    matches = list_matches.join(best_mined, "url", "full").select(
        col("url").alias(join_key), struct("*").alias(match_col)
    )
    output_cols = {
        "host": extract_host(col(join_key)),
        "path": extract_path(col(join_key)),
        "rule": col(f"{match_col}.rule"),
        "verdict": coalesce(
            f"{match_col}.verdict", f"{match_col}.mined.verdict", lit(default)
        ),
        "mined_rule": col(f"{match_col}.mined.tokens"),
        "confidence": col(f"{match_col}.mined.confidence"),
    }
    return (
        keyed_pages.join(materialize(matches), join_key, "left")
        .withColumns(output_cols)
        .drop(join_key, match_col)
    )


def _find_frequent_tokens(occurrences: DataFrame, enough: float) -> DataFrame:
    """Group frequent tokens that occur in the same ``n_urls`` URLs, compared by 128-bit digest, under one ``token``.

    These equivalent tokens (``twins``) are interchangeable in any rule, and a rule containing two of them is redundant.
    """
    digest_cols = ("low", "high")
    digest_aggs = (
        bit_xor(xxhash64(lit(name), "url", "verdict")).alias(name)
        for name in digest_cols
    )
    by_verdict = occurrences.groupBy("token", "verdict").agg(
        count("*").alias("count"), *digest_aggs
    )
    count_aggs = F.max("count").alias("n_agreeing"), F.sum("count").alias("n_urls")
    token_stats = by_verdict.groupBy("token").agg(
        *count_aggs, *(bit_xor(name).alias(name) for name in digest_cols)
    )
    by_digest = token_stats.filter(col("n_agreeing") >= enough).groupBy(
        "n_urls", *digest_cols
    )
    equivalents = collect_list(struct("n_urls", "token"))
    return by_digest.agg(
        F.min("token").alias("token"), equivalents.alias("twins")
    ).drop(*digest_cols)


def _collect_tokens_by_frequency() -> Column:
    return sort_array(collect_list(struct("n_urls", "token")))["token"]


def _mine_frequent_itemsets(
    baskets: DataFrame, frequent_tokens: DataFrame, enough: float
) -> DataFrame:
    """Use FP-growth to find the itemsets (``tokens``) that occur with a ``verdict`` in at least ``enough`` URLs."""
    transactions = baskets.select(
        array_append("url_tokens", concat(lit(_VERDICT_ITEM_PREFIX), "label")).alias(
            "items"
        )
    )

    # Subtract 0.5 so that rounding cannot raise the required basket count by one.
    min_support = min(1.0, max(enough - 0.5, 0.5) / max(baskets.count(), 1))
    itemsets = (
        FPGrowth(itemsCol="items", minSupport=min_support)
        .fit(transactions)
        .freqItemsets.filter(col("freq") >= enough)
    )
    label = get(
        F.filter("items", lambda item: item.startswith(_VERDICT_ITEM_PREFIX)), 0
    )
    labelled = itemsets.select(
        "items", substr(label, lit(len(_VERDICT_ITEM_PREFIX) + 1)).alias("verdict")
    ).dropna()
    itemset_tokens = join_lookup(
        labelled.withColumn("token", explode("items")), frequent_tokens, ["token"]
    )
    return (
        itemset_tokens.groupBy("items", "verdict")
        .agg(_collect_tokens_by_frequency().alias("tokens"))
        .drop("items")
    )


def _grow_itemsets(basket_counts: DataFrame, enough: float) -> DataFrame:
    """Count frequent itemsets level by level, keeping multi-token ones only if each token excludes a false positive.

    A token that excludes none can be removed from the itemset and all its supersets without lowering confidence, so
    those itemsets are redundant and can be pruned.
    """
    token_labels = basket_counts.select(
        explode("url_tokens").alias("token"), "label"
    ).distinct()
    singletons = token_labels.selectExpr("array(token) as tokens", "label as verdict")
    last_position = array_position("url_tokens", element_at("tokens", -1))
    remaining_tokens = F.filter("url_tokens", lambda _, idx: idx >= last_position)
    extensions = transform(
        remaining_tokens, lambda token: array_append("tokens", token)
    )
    subsets = transform("tokens", lambda token: array_remove("tokens", token))

    with workspace(basket_counts.sparkSession, "combinations") as stage:
        levels = [
            stage(_count_rule_outcomes(_match_rules(basket_counts, singletons), enough))
        ]
        while not (frontier := levels[-1].filter("n_wrong > 0")).isEmpty():
            matches = _match_rules(
                basket_counts, frontier.select("tokens", "verdict")
            ).withColumn("tokens", explode(extensions))
            candidates = _count_rule_outcomes(matches, enough)
            parents = frontier.selectExpr(
                "tokens as part", "verdict", "n_wrong as n_wrong_before"
            )
            with_parents = candidates.withColumn("part", explode(subsets)).join(
                parents, ["part", "verdict"]
            )
            improvements = (
                with_parents.filter("n_wrong < n_wrong_before")
                .groupBy(candidates.columns)
                .count()
            )
            levels.append(
                stage(improvements.filter(col("count") == size("tokens")).drop("count"))
            )
        return materialize(reduce(DataFrame.union, levels))


def _count_rule_outcomes(matches: DataFrame, enough: float) -> DataFrame:
    """Count the URLs each rule classifies correctly and incorrectly, keeping rules with at least ``enough`` correct."""
    n_correct = F.sum(when(col("label") == col("verdict"), col("count")))
    count_aggs = n_correct.alias("n_right"), (F.sum("count") - n_correct).alias(
        "n_wrong"
    )
    return (
        matches.groupBy("tokens", "verdict")
        .agg(*count_aggs)
        .filter(col("n_right") >= enough)
    )


def _match_rules(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules whose ``tokens`` are a subset of its ``url_tokens``, indexed by their rarest token."""
    index = rules.groupBy(col("tokens")[0].alias("token")).agg(
        collect_list(struct("*")).alias("postings")
    )
    candidates = join_lookup(
        rows.withColumn("token", explode("url_tokens")), index, ["token"]
    )
    is_present = partial(array_contains, "url_tokens")
    matching_rules = F.filter(
        "postings", lambda rule: forall(rule["tokens"], is_present)
    )
    return candidates.select(*rows.columns, inline(matching_rules))


def _prune_redundant_rules(rules: DataFrame) -> DataFrame:
    """Drop rules for which a proper subset of their tokens gives the same verdict with equal or higher confidence."""
    supersets = rules.select(
        col("tokens").alias("url_tokens"),
        struct("verdict", "confidence").alias("longer"),
    )
    redundant = _match_rules(supersets, rules).filter(
        "size(tokens) < size(url_tokens) and verdict = longer.verdict and confidence >= longer.confidence"
    )
    return rules.join(
        redundant.selectExpr("url_tokens as tokens", "verdict"),
        ["tokens", "verdict"],
        "left_anti",
    )


def _expand_equivalent_tokens(
    rules: DataFrame, frequent_tokens: DataFrame
) -> DataFrame:
    """Expand each rule into the Cartesian product of its tokens' equivalents."""

    def extend_combinations(acc, equivalents):
        return flatten(
            transform(
                acc,
                lambda prefix: transform(
                    equivalents, lambda token: array_append(prefix, token)
                ),
            )
        )

    rule_tokens = join_lookup(
        rules.withColumn("token", explode("tokens")), frequent_tokens, ["token"]
    )
    grouped = rule_tokens.groupBy(rules.columns).agg(
        collect_list("twins").alias("twins")
    )
    initial_value = array(
        array().cast(frequent_tokens.schema["twins"].dataType.simpleString())
    )
    expanded = grouped.withColumn(
        "chosen", explode(aggregate("twins", initial_value, extend_combinations))
    )
    return expanded.withColumn("tokens", sort_array("chosen")["token"]).select(
        rules.columns
    )
