"""Test indexed URL rule matching against brute-force matching. All sites are fictional."""

import random
import re

import pytest

from punctua.llm.queries import SITE_RULES, read_table, url_verdicts
from punctua.llm.url_filter import (
    BLOCKED_HOST_WORDS,
    BLOCKED_PATHS,
    candidate_rules,
    compile_pattern_rules,
    create_rule_table,
    compile_site_rules,
    with_url_verdicts,
)
from tests.comparing import assert_same_rows, get_query_plan, rows_of
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    lower_ascii,
    with_colliding_columns,
)

SITES = [
    *SITE_RULES,
    ("block", "a.net", ""),
    ("allow", "A.net", ""),
    ("allow", "b.a.net", "/X.y"),
]
PATTERNS = [
    ("block", "host", "^ads^"),
    ("block", "host", "^ads^"),
    ("block", "url", "x*1"),
    ("block", "path", ".exe|"),
    ("block", "url", "?q=(1)&"),
    ("block", "url", "é"),
    ("allow", "path", "|/de/"),
]


def matches_pattern(pattern, text):
    wildcards = {"*": ".*", "^": r"([^a-z0-9]|\A|\Z)"}
    regex = "".join(
        wildcards.get(x, re.escape(x)) for x in lower_ascii(pattern).strip("|")
    )
    regex = r"\A" * pattern.startswith("|") + regex + r"\Z" * pattern.endswith("|")
    return text is not None and re.search(regex, lower_ascii(text), re.DOTALL)


def expected_verdict(url, sites, patterns):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = lower_ascii(host)
    text_by_scope = {"host": host, "path": path, "url": url}
    site_matches = [
        (len(domain + prefix), action == "block", domain.lower() + prefix, action)
        for action, domain, prefix in sites
        if f".{host}".endswith(f".{domain.lower()}") and path.startswith(prefix)
    ]
    pattern_matches = [
        (action == "allow", len(pattern), pattern, action)
        for action, scope, pattern in patterns
        if matches_pattern(pattern, text_by_scope[scope])
    ]
    site, pattern = (
        max(matches, default=[None] * 4) for matches in (site_matches, pattern_matches)
    )
    return host, path, site[2], site[3] or pattern[3] or "allow", pattern[2]


def build_rules(spark):
    sites = compile_site_rules(
        create_rule_table(spark, SITES, "action", "host", "path")
    )
    return sites.union(
        compile_pattern_rules(
            create_rule_table(spark, PATTERNS, "action", "scope", "pattern")
        )
    )


def test_indexed_lookup_matches_brute_force(spark):
    rng = random.Random(1)
    url_parts = [
        ["http://", "HTTPS://", "://", "", "a?b://"],
        ["", "www.", "ADS.", "roads.", "my-ads-", "b.", "not", "É.", "user@"],
        [
            "example.org",
            "Example.ORG",
            "org",
            "a.net",
            "x.com",
            "example.org:80",
            "org.uk",
            "",
        ],
        [
            "",
            "/",
            "/es/",
            "/ES/",
            "/es",
            "/en/1",
            "/en/19",
            "/de/",
            "/fr/",
            "/X.y",
            "/Xzy",
            "\n",
        ],
        ["", "a.exe", "a.exe5", "?q=(1)&r", "#/de/", "?u=http://example.org/es/", "é"],
    ]
    urls = ["".join(map(rng.choice, url_parts)) for _ in range(3000)]
    urls += [None, "", "http://x.com/de/" + "long/" * 100_000]
    rows = [*enumerate(urls), (0, urls[0]), (None, urls[1])]
    pages = with_colliding_columns(
        spark.createDataFrame(rows, "page_id long, url string"), "rule", "host"
    )
    actual = with_url_verdicts(pages, build_rules(spark)).collect()
    assert_same_rows(
        [
            (row.page_id, row.host, row.path, row.rule, row.verdict, row.pattern)
            for row in actual
        ],
        [(page_id, *expected_verdict(url, SITES, PATTERNS)) for page_id, url in rows],
    )
    assert_colliding_columns_preserved(actual[0])


def test_candidate_rules_are_limited_to_rare_token_matches(spark):
    ids_df = spark.range(2000)
    pages = ids_df.selectExpr(
        "concat('http://www.site', id, '.example.com/en/') AS url"
    )
    rules = ids_df.selectExpr(
        "'block' AS action",
        "concat('www.site', 2 * id, '.example.com') AS host",
        "'/en/' AS path",
    )
    assert candidate_rules(pages, compile_site_rules(rules)).count() == 1000


def test_handles_empty_tables_and_rejects_invalid_actions(spark):
    pages = spark.sql("SELECT 'http://ads.example.org/' AS url")
    assert with_url_verdicts(pages.limit(0), build_rules(spark)).collect() == []
    assert (
        with_url_verdicts(pages, build_rules(spark).limit(0)).first().verdict == "allow"
    )
    invalid_rules = compile_site_rules(
        create_rule_table(spark, [("deny", "org", "/")], "action", "host", "path")
    )
    with pytest.raises(Exception, match="action must be one of: allow, block"):
        with_url_verdicts(pages, invalid_rules)


def test_sample_verdicts_match_brute_force(spark, sample):
    patterns = [("block", "host", f"^{word}^") for word in BLOCKED_HOST_WORDS]
    patterns += [("block", "path", path) for path in BLOCKED_PATHS]
    pages = read_table(spark, sample, "pages").select("page_id", "url").collect()
    verdicts = url_verdicts(spark, sample)
    assert not re.search("Python|html|NestedLoop", get_query_plan(verdicts))
    expected = [
        (page_id, *expected_verdict(url, SITE_RULES, patterns))
        for page_id, url in pages
    ]
    assert_same_rows(rows_of(verdicts), expected)
