"""Allow or block pages by URL rules, using an inverted index to avoid testing every rule against every URL.

Rules are rows of ``kind, rule, action``; the action is ``allow`` or ``block``. There are two kinds:

``site``      a host and a path prefix, like ``example.com/en/``. Matches that prefix on the host and its subdomains.
``pattern``   a case-insensitive substring of the host, path and query. ``*`` matches anything, and ``^`` matches the
              start, the end, or one non-alphanumeric character.

A token is a run of letters and digits. Each rule is indexed by the rarest token that every matching URL must contain.
URLs are joined to the index on their tokens, and only those candidate rules have their regular expressions evaluated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adshelf.llm.columns import ascii_lower
from adshelf.llm.urls import extract_host, extract_path, extract_query
from adshelf.operators.joins import fits_broadcast, semi_join
from adshelf.sources.files import materialize

SITE_RULE = "site"
PATTERN_RULE = "pattern"
ALLOW = "allow"
BLOCK = "block"

RULE_COLUMNS = ("kind", "rule", "action")
# Index key for rules that contain no complete token. It is added to every URL's tokens.
WILDCARD_TOKEN = ""
NUM_SALTS = 16


def _extract_tokens(text: Column, pattern: str = "[a-z0-9]+") -> Column:
    return F.array_distinct(F.regexp_extract_all(ascii_lower(text), F.lit(pattern), 0))


def _escape_regex(text: Column) -> Column:
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Return the distinct valid rules, each with its URL ``regex`` and the ``tokens`` a matching URL must contain."""
    is_site = F.col("kind") == SITE_RULE
    rule = F.col("rule")
    site_url = F.concat(F.lit("://"), rule)
    site_regex = F.concat(
        F.lit(r"\A(?:[^/?]*\.)?"),
        _escape_regex(extract_host(site_url)),
        F.lit("(?![^/?])"),
        _escape_regex(extract_path(site_url)),
    )
    wildcard_regex = F.replace(_escape_regex(rule), F.lit(r"\*"), F.lit(".*"))
    pattern_regex = F.concat(
        F.lit("(?is)"),
        F.replace(wildcard_regex, F.lit(r"\^"), F.lit(r"(?:[^a-z0-9]|\A|\z)")),
    )
    # Skip tokens next to a wildcard or an unanchored end, as they may be part of a longer token in the URL.
    rule_glob = F.when(
        is_site, F.concat(extract_host(site_url), extract_path(site_url))
    ).otherwise(F.concat(F.lit("*"), rule))
    tokens = _extract_tokens(
        F.concat(rule_glob, F.lit("*")), "(?<![a-z0-9*])[a-z0-9]+(?![a-z0-9*])"
    )
    is_valid = (
        F.col("kind").isin(SITE_RULE, PATTERN_RULE)
        & F.col("action").isin(ALLOW, BLOCK)
        & (rule != "")
    )
    regex = F.when(is_site, site_regex).otherwise(pattern_regex)
    return (
        rules.select(*RULE_COLUMNS)
        .where(is_valid)
        .distinct()
        .withColumns({"regex": regex, "tokens": tokens})
    )


def _parse_urls(pages: DataFrame) -> DataFrame:
    url = F.col("url")
    parsed = pages.select(
        "page_id",
        "url",
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
    )
    return parsed.select(
        "page_id",
        "host",
        "path",
        F.concat("host", "path", extract_query(url)).alias("address"),
    )


def build_rule_index(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each rule with its ``regex``, keyed by its ``token`` that occurs in the fewest page URLs."""
    rule_tokens = materialize(
        _compile_rules(rules).select(
            *RULE_COLUMNS, "regex", F.explode_outer("tokens").alias("token")
        ),
        "rules",
    )
    url_tokens = _parse_urls(pages).select(
        F.explode(_extract_tokens(F.col("address"))).alias("token")
    )
    frequencies = semi_join(
        url_tokens.groupBy("token").count(), rule_tokens.select("token"), skewed=False
    )
    rarest_token = F.min(F.struct(F.coalesce("count", F.lit(0)), "token"))["token"]
    with_counts = rule_tokens.join(frequencies, "token", "left")
    return with_counts.groupBy(*RULE_COLUMNS, "regex").agg(
        F.coalesce(rarest_token, F.lit(WILDCARD_TOKEN)).alias("token")
    )


def _join_matching_rules(urls: DataFrame, index: DataFrame) -> DataFrame:
    """Return one row per URL and matching rule, plus one row per URL with a null ``token``.

    Common tokens such as ``com`` skew the join, so it is salted when the index is too large to broadcast.
    """
    tokens = F.concat(
        _extract_tokens(F.col("address")), F.array(F.lit(WILDCARD_TOKEN), F.lit(None))
    )
    url_tokens = urls.withColumn("token", F.explode(tokens))
    indexed_rules = index.withColumnRenamed("token", "filed_under")
    join_condition = (F.col("token") == F.col("filed_under")) & F.regexp_like(
        "address", "regex"
    )
    if fits_broadcast(index):
        indexed_rules = F.broadcast(indexed_rules)
    else:
        indexed_rules = indexed_rules.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)))
        ).hint("merge")
        join_condition &= F.col("origin") % NUM_SALTS == F.col("salt")
    return url_tokens.join(indexed_rules, join_condition, "left").where(
        F.col("token").isNull() | F.col("rule").isNotNull()
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict, pattern`` for every ``page_id, url`` row, preserving duplicates.

    ``rule`` is the longest matching site rule and ``pattern`` the longest matching pattern, or null; block rules win
    ties. ``verdict`` is the site rule's action, falling back to the pattern's and then to ``default``. A null URL is
    treated as empty. Rules that are empty or have an unknown kind or action are ignored.
    """
    index = materialize(build_rule_index(pages, rules), "index")
    # Salt by source partition id so that duplicate rows from different partitions stay separate.
    urls = _parse_urls(pages).withColumn("origin", F.spark_partition_id())
    priority = F.struct(F.length("rule"), "action", "rule")
    best_matches = (
        _join_matching_rules(urls, index)
        .groupBy(*urls.columns)
        .agg(
            *(
                F.max(F.when(F.col("kind") == kind, priority)).alias(kind)
                for kind in (SITE_RULE, PATTERN_RULE)
            ),
            F.count_if(F.col("token").isNull()).alias("rows"),
        )
    )
    return best_matches.withColumn(
        "row", F.explode(F.sequence(F.lit(1), "rows"))
    ).select(
        "page_id",
        "host",
        "path",
        F.col(SITE_RULE)["rule"].alias("rule"),
        F.coalesce(
            F.col(SITE_RULE)["action"], F.col(PATTERN_RULE)["action"], F.lit(default)
        ).alias("verdict"),
        F.col(PATTERN_RULE)["rule"].alias("pattern"),
    )
