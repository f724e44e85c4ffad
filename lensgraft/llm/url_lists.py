"""URL parsing and allowlist/blocklist matching, using only column expressions and joins.

The host runs from the first ``://`` to the next ``/``, ``?``, ``#`` or the end, with ASCII letters lowercased. The path
runs from there to the next ``?``, ``#`` or the end. Both are empty for a null URL or one without ``://``.
"""

from __future__ import annotations

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    inline,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract,
    struct,
    substring_index,
    translate,
)

from lensgraft.functions.numeric import constant_array
from lensgraft.operators.sizing import join_lookup

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = "://([^/?#]*)([^?#]*)"


def extract_host(url: Column) -> Column:
    """Extract the host from a URL."""
    return translate(
        regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, 1),
        ascii_uppercase,
        ascii_lowercase,
    )


def extract_path(url: Column) -> Column:
    """Extract the path from a URL."""
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, 2)


def create_url_rules(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """A short list as a table of ``rule`` and ``verdict``. A rule is a host and a path's start: ``example.org/es/``."""
    entries = [{"rule": rule, "verdict": verdict} for rule, verdict in verdicts.items()]
    rules = constant_array(entries, "struct<rule string, verdict string>")
    return spark.range(1, numPartitions=1).select(inline(rules))


def match_url_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``url``, ``rule`` and ``verdict`` for each of the distinct ``urls`` that matches a rule.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The longest rule takes
    precedence; ties are broken by the longer host, then block over allow.

    Each URL is joined on its domain suffixes and on its path truncated to each prefix length listed for that domain.
    A host can therefore have any number of rules, and no rule is compared with a URL it does not match.
    """
    rule_url = concat(lit("://"), "rule")
    priority = struct(
        length("rule").alias("length"),
        length("domain").alias("host_length"),
        "verdict",
        "rule",
    )
    parsed_rules = rules.select(
        "rule",
        "verdict",
        extract_host(rule_url).alias("domain"),
        extract_path(rule_url).alias("start"),
    ).dropna()
    rules_by_prefix = parsed_rules.groupBy("domain", "start").agg(
        F.max(priority).alias("entry")
    )
    prefix_lengths = parsed_rules.groupBy("domain").agg(
        collect_set(length("start")).alias("lengths")
    )
    max_labels = (
        parsed_rules.agg(F.max(regexp_count("domain", lit(r"\.")) + 1)).first()[0] or 1
    )

    parsed_urls = urls.select(
        "url",
        extract_host(col("url")).alias("host"),
        extract_path(col("url")).alias("path"),
    )
    domains = array_distinct(
        array(*(substring_index("host", ".", -n) for n in range(1, max_labels + 1)))
    )
    domain_matches = join_lookup(
        parsed_urls.withColumn("domain", explode(domains)),
        prefix_lengths,
        ["domain"],
        salt_by="url",
    )
    candidates = domain_matches.withColumn("length", explode("lengths")).filter(
        col("length") <= length("path")
    )
    prefixes = candidates.select(
        "url", "domain", left("path", col("length")).alias("start")
    )
    matches = join_lookup(prefixes, rules_by_prefix, ["domain", "start"], salt_by="url")
    return (
        matches.groupBy("url")
        .agg(F.max("entry").alias("best"))
        .select("url", "best.rule", "best.verdict")
    )
