"""Indexed rule matching agrees with brute-force matching of every rule against every URL. All URLs are synthetic."""

import itertools
import random
import re

import pytest

from adshelf.llm.url_filter import apply_url_rules, build_rule_index
from adshelf.schemas import STRING, build_schema
from tests.llm.corpus import PAGES, with_conflicting_columns
from tests.support import to_multiset, create_df

RULES = build_schema(kind=STRING, rule=STRING, action=STRING)
SITE_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
}
SITE_RULES |= {"ads.net": "block", "net/e": "allow"}
PATTERN_RULES = {
    "^ads^": "block",
    "ample": "block",
    "^ads^*/en^": "allow",
    "q=(1": "block",
    "ds.o": "allow",
}


def create_pages_df(spark, urls):
    return with_conflicting_columns(
        create_df(spark, PAGES, [(page_id, url, None) for page_id, url in urls])
    )


def classify_by_brute_force(url):
    url_match = re.search("://([^/?#]*)([^?#]*)([^#]*)", url or "")
    host, path, query = url_match.groups() if url_match else ("", "", "")
    host = host.encode().lower().decode()

    def matches_site(rule):
        domain, slash, path_prefix = rule.partition("/")
        return f".{host}".endswith(f".{domain}") and path.startswith(
            slash + path_prefix
        )

    def matches_pattern(rule):
        regex = re.escape(rule).replace(r"\*", ".*").replace(r"\^", "[^a-z0-9]")
        return re.search(
            regex, f" {host}{path}{query} ", re.IGNORECASE | re.DOTALL | re.ASCII
        )

    site = max(filter(matches_site, SITE_RULES), key=len, default=None)
    pattern = max(
        filter(matches_pattern, PATTERN_RULES),
        key=lambda rule: (len(rule), PATTERN_RULES[rule], rule),
        default=None,
    )
    return (
        host,
        path,
        site,
        SITE_RULES.get(site) or PATTERN_RULES.get(pattern) or "allow",
        pattern,
    )


@pytest.mark.parametrize("session", ["spark", "large_table_spark"])
def test_verdicts_match_brute_force(request, session):
    spark = request.getfixturevalue(session)
    hosts = [
        "com",
        "Example.COM",
        "www.example.com",
        "notexample.com",
        "example.com:80",
        "x.ads.net",
        "ads.network",
    ]
    hosts += ["leads.org", "ADS.org", "É.net", ""]
    suffixes = [
        "",
        "/",
        "/en/1",
        "/EN/",
        "/english",
        "?to=/en/",
        "#/en/",
        "/x.com/en/",
        "/a\n?q=(1",
        "/" + "long/" * 5000,
    ]
    urls = [
        None,
        "",
        "example.com/en/",
        *(
            f"http://{host}{suffix}"
            for host, suffix in itertools.product(hosts, suffixes)
        ),
    ]
    rows = [*enumerate(urls), (None, urls[15]), (15, urls[15])]
    rules = [("site", *rule) for rule in SITE_RULES.items()] + [
        ("pattern", *rule) for rule in PATTERN_RULES.items()
    ]
    invalid_rules = [
        ("site", None, "block"),
        ("pattern", "", "block"),
        ("other", "com", "block"),
        ("pattern", "com", None),
    ]
    verdicts_df = apply_url_rules(
        create_pages_df(spark, rows), create_df(spark, RULES, rules * 2 + invalid_rules)
    )
    assert to_multiset(verdicts_df) == to_multiset(
        (page_id, *classify_by_brute_force(url)) for page_id, url in rows
    )


def test_rule_is_indexed_by_rarest_complete_token(spark):
    urls = [
        f"http://shop{random.Random(n).randrange(3)}.example.com/en/" for n in range(30)
    ] + ["http://rare.com/en/"]
    rules = [
        ("site", "rare.com/en/", "block"),
        ("site", "example.com/unseen", "block"),
        ("pattern", "are", "block"),
    ]
    index = build_rule_index(
        create_pages_df(spark, enumerate(urls)), create_df(spark, RULES, rules)
    )
    assert dict(index.select("rule", "token").collect()) == {
        "rare.com/en/": "rare",
        "example.com/unseen": "example",
        "are": "",
    }


def test_ties_resolve_to_block_and_default_applies_without_rules(spark):
    pages_df = create_pages_df(spark, [(1, "http://a.org/")])
    conflicting_rules = create_df(
        spark, RULES, [("site", "org/", "allow"), ("site", "org/", "block")]
    )
    assert apply_url_rules(pages_df, conflicting_rules).first().verdict == "block"
    assert to_multiset(
        apply_url_rules(pages_df, create_df(spark, RULES, []), "block")
    ) == to_multiset([(1, "a.org", "/", None, "block", None)])
