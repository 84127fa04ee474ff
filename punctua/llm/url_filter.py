"""URL filtering with rules indexed by their rarest literal token, using only built-in functions.

A token is a maximal run of ASCII letters and digits, lowercased. A URL that matches a rule contains
all of the rule's tokens, so each rule is indexed by the one that occurs in the fewest URLs. URLs
are joined to rules on that token, and regexes are evaluated only for these candidates. Rules stay
in a DataFrame throughout, so this scales to millions of rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    inline,
    length,
    lit,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    when,
)

from punctua.llm.columns import ascii_lower, unique_column_name
from punctua.operators.lookups import broadcast_if_small
from punctua.scratch import materialize, working_tables

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate adult, gambling, pill-selling, advertising and spam sites.
BLOCKED_HOST_WORDS = (
    "adult porn xxx bets betting casino poker pills viagra ads adserver spam"
).split()
# Paths of login forms, shopping carts and executables, which contain no prose.
BLOCKED_PATHS = (
    "/wp-login.php|",
    "|/login^",
    "|/cart/",
    "|/checkout/",
    ".exe|",
    ".apk|",
)

_TOKEN = "[a-z0-9]+"
# Catch-all token added to every URL, used to index rules that have no literal token.
_ANY_TOKEN = ""
_BOUNDARY = r"(?:[^A-Za-z0-9]|\A|\z)"


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host (first ``://`` up to ``/``, ``?`` or ``#``); empty if absent."""
    return ascii_lower(regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1))


def extract_path(url: Column) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``); empty if absent."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def _validate_enum_column(name: str, *allowed: str) -> Column:
    error = raise_error(f"a rule's {name} must be one of: {', '.join(allowed)}")
    return when(col(name).isin(*allowed), col(name)).otherwise(error).alias(name)


def _escape_regex(literal: Column, special_chars: str = r"\p{Punct}") -> Column:
    return regexp_replace(literal, special_chars, r"\\$0")


def _whole_tokens(literal: Column) -> Column:
    """Extract tokens delimited on both sides, since any other may be part of a longer token."""
    pattern = f"(?<=[^a-z0-9*]){_TOKEN}(?=[^a-z0-9*])"
    return regexp_extract_all(ascii_lower(literal), lit(pattern), 0).alias("tokens")


def compile_site_rules(rules: DataFrame) -> DataFrame:
    """Compile site rules from rows of ``action``, ``host`` and ``path``.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. A null
    path is treated as empty, and a rule with a null host matches nothing.
    """
    host = ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    regex = concat(
        lit(r"\A(?:[^/]*\.)?"),
        _escape_regex(host),
        lit(r"(?=/|\z)"),
        _escape_regex(path),
    )
    return rules.select(
        concat(host, path).alias("rule"),
        _validate_enum_column("action", ALLOW, BLOCK),
        lit("site").alias("scope"),
        regex.alias("regex"),
        _whole_tokens(concat(lit("."), host, lit("/"), path)),
    )


def compile_pattern_rules(rules: DataFrame) -> DataFrame:
    """Compile pattern rules from rows of ``action``, ``scope`` (host, path or url) and ``pattern``.

    A pattern can match anywhere in its scope, ignoring ASCII case. ``*`` matches any text, ``^``
    matches either end of the scope or one character that is not an ASCII letter or digit, and a
    leading or trailing ``|`` anchors the pattern to that end.
    """
    pattern = col("pattern")
    body = _escape_regex(
        regexp_replace(pattern, r"\A\||\|\z", ""), r"[\p{Punct}&&[^*^]]"
    )
    body = replace(replace(body, lit("*"), lit(".*")), lit("^"), lit(_BOUNDARY))
    start_anchor = when(pattern.startswith("|"), r"\A").otherwise("")
    end_anchor = when(pattern.endswith("|"), r"\z").otherwise("")
    return rules.select(
        pattern.alias("rule"),
        _validate_enum_column("action", ALLOW, BLOCK),
        _validate_enum_column("scope", "host", "path", "url"),
        concat(lit("(?is)"), start_anchor, body, end_anchor).alias("regex"),
        _whole_tokens(pattern),
    )


def standard_patterns(spark: SparkSession) -> DataFrame:
    """Return compiled block rules for ``BLOCKED_HOST_WORDS`` and ``BLOCKED_PATHS``."""
    host_rules = [(BLOCK, "host", f"^{word}^") for word in BLOCKED_HOST_WORDS]
    path_rules = [(BLOCK, "path", path) for path in BLOCKED_PATHS]
    return compile_pattern_rules(
        create_rule_table(spark, host_rules + path_rules, "action", "scope", "pattern")
    )


def create_rule_table(
    spark: SparkSession, rows: list[tuple[str, ...]], *columns: str
) -> DataFrame:
    """Create a DataFrame from a short, non-empty list of rules without needing Python workers."""
    records = array(*[struct(*map(lit, row)) for row in rows])
    return spark.range(1, numPartitions=1).select(inline(records)).toDF(*columns)


def _index_by_rarest_token(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Deduplicate rules and key each by its ``token`` that occurs in the fewest URLs."""
    rule_tokens = materialize(
        rules.withColumn("token", explode_outer("tokens")).drop("tokens")
    )
    distinct_tokens = broadcast_if_small(
        materialize(rule_tokens.select("token").distinct())
    )
    url_counts = materialize(
        url_tokens.join(distinct_tokens, "token", "semi").groupBy("token").count()
    )
    rarest_token = F.min(struct(coalesce("count", lit(0)), "token")).token
    return materialize(
        rule_tokens.join(url_counts, "token", "left")
        .groupBy("rule", "action", "scope", "regex")
        .agg(coalesce(rarest_token, lit(_ANY_TOKEN)).alias("token"))
    )


def candidate_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each non-null ``url`` to rules by token, giving a superset of the rules it matches."""
    tokens = regexp_extract_all(ascii_lower(col("url")), lit(_TOKEN), 0)
    all_tokens = array_append(array_distinct(tokens), _ANY_TOKEN)
    url_tokens = pages.select("url", explode(all_tokens).alias("token"))
    return url_tokens.join(
        broadcast_if_small(_index_by_rarest_token(rules, url_tokens)), "token"
    )


def with_url_verdicts(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, site ``rule``, ``pattern`` and ``verdict``.

    ``rules`` is any union of ``compile_site_rules`` and ``compile_pattern_rules`` outputs. The
    longest matching site rule takes precedence, and block wins ties. If none matches, pattern rules
    apply: allow overrides block, and the longest such pattern is reported. The default is allow.

    A null URL matches nothing. Null URLs and those without ``://`` have an empty host and path.
    The verdict depends only on the full URL. Duplicate pages get the same verdict, duplicate rules
    count once, and empty input produces empty output.
    """
    url = col("url")
    scope = col("scope")
    action = col("action")
    match_target = (
        when(scope == "site", concat(extract_host(url), extract_path(url)))
        .when(scope == "host", extract_host(url))
        .when(scope == "path", extract_path(url))
        .otherwise(url)
    )
    site_priority = struct(length("rule"), action == BLOCK, "rule", "action")
    pattern_priority = struct(action == ALLOW, length("rule"), "rule", "action")
    top_rules = struct(
        F.max(when(scope == "site", site_priority)).alias("site"),
        F.max(when(scope != "site", pattern_priority)).alias("pattern"),
    )
    key_col = unique_column_name(pages, "_url")
    match_col = unique_column_name(pages, "_winners")
    with working_tables(pages.sparkSession) as persist_result:
        matched_urls = persist_result(
            candidate_rules(pages, rules)
            .filter(regexp_like(match_target, col("regex")))
            .groupBy(url.alias(key_col))
            .agg(top_rules.alias(match_col))
        )
    best_match = col(match_col)
    new_columns = {
        "host": extract_host(url),
        "path": extract_path(url),
        "rule": best_match.site.rule,
        "verdict": coalesce(
            best_match.site.action, best_match.pattern.action, lit(ALLOW)
        ),
        "pattern": best_match.pattern.rule,
    }
    return (
        pages.join(matched_urls, url == col(key_col), "left")
        .withColumns(new_columns)
        .drop(key_col, match_col)
    )
