"""Information-theoretic PII sanitisation (Sánchez and Batet, JASIST 2016).

Protected entities are the email addresses, IP addresses, card numbers and phone numbers in a
corpus, plus any names the caller lists. Masking an entity is not enough if the surrounding words
can re-identify it. A term ``t`` discloses the fraction ``PMI(e, t) / IC(e)`` of the information in
an entity ``e``: 0 if they are independent, 1 if the term only ever co-occurs with the entity. Both
quantities are estimated from document frequencies over the whole corpus.

Uses only built-in Spark functions.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_position,
    bit_xor,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    forall,
    format_string,
    least,
    length,
    lit,
    log2,
    lower,
    nullifzero,
    pmod,
    regexp_extract_all,
    regexp_replace,
    reverse,
    rint,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    try_divide,
    when,
    xxhash64,
)

from punctua.llm.columns import unique_column_name
from punctua.llm.spans import (
    apply_edits,
    collect_edits,
    find_matches,
    text_key,
    with_covered_offset,
)
from punctua.operators.lookups import broadcast_if_small, is_broadcastable
from punctua.scratch import materialize, working_tables

# Possessive quantifiers avoid stack overflows on very long matches, and lookbehinds stop the search
# from restarting inside a run that has already failed. Neither changes what is matched.
IDENTIFIER_PATTERNS = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PII_KINDS = (*IDENTIFIER_PATTERNS, "listed", "term")

PAIRS_PER_PART = 1 << 20

_MAX_TASKS = 100_000
# Every valid identifier has an at sign, a plus before a digit, four dotted numbers or 16 digits.
_IDENTIFIER_PREFILTER = (
    r"[0-9@](?:(?<=@|\+[0-9])|(?:\.[0-9]++){2}\.[0-9]|(?:[\x20-]?[0-9]){15})"
)
_TERM_CHAR_PATTERN = r"[\p{L}\p{M}\p{N}]"
_SPANS_SCHEMA = "array<struct<kind:string,start:int,end:int>>"


@dataclass(frozen=True)
class DisclosureConfig:
    """Thresholds for generalising or removing terms that disclose an entity.

    A term co-occurs with an entity if both appear in the same text, at any distance. A pair is only
    scored if it co-occurs in at least ``min_texts`` distinct texts. A term scoring at least
    ``generalise_at`` is replaced with its class (name, number or word), and one scoring at least
    ``remove_at`` is removed. ``listed`` holds words or phrases to protect like identifiers, matched
    case-insensitively.

    A rare term can co-occur with a very common entity a few times by chance. A term is therefore
    left unchanged unless the co-occurrence count times the pair's PMI reaches ``log2`` of the total
    number of texts. This significance threshold grows with the corpus. The test, including its PMI,
    uses only distinct texts, so duplicates do not affect it.
    """

    generalise_at: float = 0.8
    remove_at: float = 0.98
    min_texts: int = 3
    listed: tuple[str, ...] = ()


def _passes_luhn(digits: Column) -> Column:
    reversed_digits = reverse(digits)
    doubled = translate(reversed_digits, "0123456789", "0246813579")

    def add_digit(acc: Column, pos: Column) -> Column:
        digit = substring(
            when(pos % 2 == 0, doubled).otherwise(reversed_digits), pos, 1
        )
        return acc + digit.cast("int")

    return aggregate(sequence(lit(1), length(digits)), lit(0), add_digit) % 10 == 0


def _listed_pattern(rule: DisclosureConfig) -> dict[str, str]:
    names = "|".join(
        map(re.escape, sorted(filter(None, rule.listed), key=len, reverse=True))
    )
    return (
        {"listed": f"(?<!{_TERM_CHAR_PATTERN})(?iu:{names})(?!{_TERM_CHAR_PATTERN})"}
        if names
        else {}
    )


def _may_contain_entity(rule: DisclosureConfig) -> Column:
    """Return whether a text may contain an entity. Most texts do not and can skip the join."""
    prefilter = "|".join([_IDENTIFIER_PREFILTER, *_listed_pattern(rule).values()])
    return coalesce(col("text").rlike(prefilter), lit(False))


def _find_entity_mentions(candidates: DataFrame, rule: DisclosureConfig) -> DataFrame:
    """Return the valid matches, each with an ``entity`` hash of its kind and normalised value."""
    matches = find_matches(candidates, IDENTIFIER_PATTERNS | _listed_pattern(rule))

    kind, value = col("kind"), col("value")
    digits = regexp_replace(value, "[^0-9]", "")
    octets = transform(split(value, r"\."), lambda part: part.try_cast("int"))
    is_valid = (
        when(kind == "ip", forall(octets, lambda octet: octet <= 255))
        .when(
            kind == "card", when(length(digits).between(16, 19), _passes_luhn(digits))
        )
        .when(kind == "phone", length(digits).between(8, 15))
        .otherwise(True)
    )
    normalised = when(kind.isin("card", "phone"), digits).otherwise(lower(value))
    return materialize(
        matches.filter(is_valid)
        .withColumn("entity", xxhash64(kind, normalised))
        .drop("value")
    )


def _explode_terms() -> Column:
    terms = regexp_extract_all("text", lit(f"{_TERM_CHAR_PATTERN}+"), 0)
    return explode(array_distinct(transform(terms, lambda term: lower(term)))).alias(
        "term"
    )


def _text_set_digest() -> Column:
    """Return an aggregate expression for the 128-bit digest of a set of distinct texts."""
    return struct(
        *[bit_xor(f"text_key.{half}").alias(half) for half in ("low", "high")]
    )


def _find_recurring_entities(mentions: DataFrame, rule: DisclosureConfig) -> DataFrame:
    """Return each text's recurring entities, with ``n_entity``, ``entity_texts`` and ``copies``.

    Entities that occur in exactly the same texts are disclosed by the same terms, so only one
    representative is kept. This avoids pairing a long address list with every surrounding word.
    """
    text_entities = materialize(
        mentions.select("text_key", "entity", "copies").distinct()
    )
    digest = _text_set_digest().alias("found_in")
    entities = materialize(
        text_entities.groupBy("entity")
        .agg(
            count("*").alias("entity_texts"), F.sum("copies").alias("n_entity"), digest
        )
        .filter(col("entity_texts") >= rule.min_texts)
        .groupBy("found_in", "n_entity", "entity_texts")
        .agg(F.min("entity").alias("entity"))
    )
    return materialize(text_entities.join(entities, "entity"))


def _can_reach_threshold(
    max_overlap: Column, n_docs: int, rule: DisclosureConfig
) -> Column:
    """Return whether a term could reach ``generalise_at`` if an entity only ever occurred with it."""
    max_doc_freq = max_overlap * F.pow(n_docs / max_overlap, 1 - rule.generalise_at)
    return col("n_term") <= ceil(max_doc_freq)


def _find_rare_terms(
    texts: DataFrame,
    duplicates: DataFrame,
    max_entity_freqs: DataFrame,
    n_docs: int,
    rule: DisclosureConfig,
) -> DataFrame:
    """Return terms that repeatedly co-occur with entities and are rare enough to disclose them.

    ``n_term`` is the corpus-wide document frequency. ``term_texts`` is the same frequency with each
    text in ``duplicates`` counted once.
    """
    weight = coalesce(1 / col("copies"), lit(1.0)).alias("weight")
    max_overlap = col("most_shared")
    return materialize(
        texts.join(max_entity_freqs, "text_key", "left")
        .join(broadcast_if_small(duplicates), "text_key", "left")
        .select("commonest", weight, _explode_terms())
        .groupBy("term")
        .agg(
            count("*").alias("n_term"),
            rint(F.sum("weight")).cast("long").alias("term_texts"),
            nullifzero(least(count("commonest"), F.max("commonest"))).alias(
                "most_shared"
            ),
        )
        .filter(
            (max_overlap >= rule.min_texts)
            & _can_reach_threshold(max_overlap, n_docs, rule)
        )
        .drop("most_shared")
    )


def _with_representative_terms(text_terms: DataFrame) -> DataFrame:
    """Add ``leader``, the representative scored for all terms with the same counts and texts."""
    count_cols = ["n_term", "term_texts"]
    terms = materialize(
        text_terms.groupBy("term", *count_cols).agg(
            _text_set_digest().alias("found_in")
        )
    )
    representatives = materialize(
        terms.groupBy("found_in", *count_cols).agg(F.min("term").alias("leader"))
    )
    term_mapping = terms.join(representatives, ["found_in", *count_cols]).select(
        "term", "leader"
    )
    return materialize(text_terms.join(term_mapping, "term"))


def _pairs(terms: DataFrame, entities: DataFrame) -> DataFrame:
    """Join each text's terms to its entities, salting skewed texts to spread them across tasks."""
    term_counts, entity_counts = (
        df.groupBy("text_key").count() for df in (terms, entities)
    )
    hot_keys = materialize(
        term_counts.join(entity_counts.toDF("text_key", "entities"), "text_key")
        .select(
            "text_key", ceil(expr("count * entities") / PAIRS_PER_PART).alias("parts")
        )
        .filter(col("parts") > 1)
    )
    total_buckets = hot_keys.agg(F.sum("parts")).first()[0]
    if not total_buckets:
        return terms.join(entities, "text_key")
    n_buckets = coalesce("parts", lit(1))
    join_keys = ["text_key", "part"]
    n_partitions = total_buckets + int(
        terms.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        salted = df.join(broadcast_if_small(hot_keys), "text_key", "left").withColumn(
            "part", salt
        )
        return salted.drop("parts").repartition(
            min(n_partitions, _MAX_TASKS), *join_keys
        )

    replicated = add_salt(entities, explode(sequence(lit(0), n_buckets - 1)))
    return (
        add_salt(terms, pmod(xxhash64("term"), n_buckets))
        .join(replicated, join_keys)
        .drop("part")
    )


def _is_significant(observed: Column, n_texts: int) -> Column:
    expected = col("entity_texts") / n_texts * col("term_texts")
    return observed * log2(observed / expected) >= math.log2(n_texts)


def _score_disclosures(
    pairs: DataFrame, n_docs: int, n_texts: int, rule: DisclosureConfig
) -> DataFrame:
    """Return the (``entity``, ``term``) pairs whose ``disclosure`` reaches ``generalise_at``."""
    information_content = log2(n_docs / col("n_entity"))
    pmi = information_content + log2(col("n_both") / col("n_term"))
    return materialize(
        pairs.groupBy(
            "entity", "n_entity", "entity_texts", "term", "n_term", "term_texts"
        )
        .agg(count("*").alias("texts"), F.sum("copies").alias("n_both"))
        .filter(
            (col("texts") >= rule.min_texts) & _is_significant(col("texts"), n_texts)
        )
        .select(
            "entity", "term", try_divide(pmi, information_content).alias("disclosure")
        )
        .filter(col("disclosure") >= rule.generalise_at)
    )


def _max_disclosures(
    terms: DataFrame,
    recurring: DataFrame,
    n_docs: int,
    n_texts: int,
    rule: DisclosureConfig,
) -> DataFrame:
    """Return the maximum disclosure over a text's entities for each text and disclosing term.

    A term that occurs in exactly the same texts as an entity, such as a name next to its address in
    staff lists, discloses it fully. These terms are matched by text-set digest and skip the
    pairwise join.
    """
    entities = recurring.select("found_in", "entity_texts").filter(
        col("entity_texts") < n_texts
    )
    exact_matches = materialize(
        terms.groupBy("term", "term_texts")
        .agg(_text_set_digest().alias("found_in"))
        .join(entities.distinct(), "found_in")
        .filter(col("entity_texts") == col("term_texts"))
        .filter(_is_significant(col("term_texts"), n_texts))
        .select("term", lit(1.0).alias("disclosure"))
        .filter(col("disclosure") >= rule.generalise_at)
    )
    text_entities = recurring.drop("found_in")
    pairs = _pairs(terms.join(exact_matches, "term", "anti"), text_entities)
    scores = _score_disclosures(pairs, n_docs, n_texts, rule)

    def filter_to_scored(df: DataFrame, key: str) -> DataFrame:
        return materialize(
            df.join(scores.select(key).distinct(), key).select("text_key", key)
        )

    return (
        _pairs(
            filter_to_scored(terms, "term"), filter_to_scored(text_entities, "entity")
        )
        .join(scores, ["entity", "term"])
        .groupBy("text_key", "term")
        .agg(F.max("disclosure").alias("disclosure"))
        .union(
            terms.join(exact_matches, "term").select("text_key", "term", "disclosure")
        )
    )


def _find_disclosing_terms(
    texts: DataFrame, candidates: DataFrame, mentions: DataFrame, rule: DisclosureConfig
) -> DataFrame:
    """Return each occurrence of a term that discloses an entity in its text, with a replacement."""
    n_docs = max(texts.count(), 1)
    duplicates = materialize(
        texts.groupBy("text_key")
        .agg(count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    n_texts = n_docs - (duplicates.agg(F.sum(col("copies") - 1)).first()[0] or 0)
    recurring = _find_recurring_entities(mentions, rule)
    max_entity_freqs = broadcast_if_small(
        materialize(
            recurring.groupBy("text_key").agg(F.max("n_entity").alias("commonest"))
        )
    )
    text_terms = materialize(
        candidates.join(max_entity_freqs, "text_key")
        .select("text_key", "commonest", _explode_terms())
        .join(
            broadcast_if_small(
                _find_rare_terms(texts, duplicates, max_entity_freqs, n_docs, rule)
            ),
            "term",
        )
        .filter(_can_reach_threshold(col("commonest"), n_docs, rule))
        .drop("commonest")
        .distinct()
    )
    mapped_terms = _with_representative_terms(text_terms)
    representatives = mapped_terms.filter(col("term") == col("leader")).drop("leader")
    max_scores = _max_disclosures(representatives, recurring, n_docs, n_texts, rule)
    score_lookup = max_scores.withColumnRenamed("term", "leader")
    disclosures = materialize(
        mapped_terms.join(score_lookup, ["text_key", "leader"]).select(
            max_scores.columns
        )
    )
    affected = candidates.join(broadcast_if_small(disclosures), "text_key", "semi")
    matches = find_matches(affected, {"term": f"{_TERM_CHAR_PATTERN}+"}).withColumn(
        "term", lower("value")
    )
    replacement = (
        when(col("disclosure") >= rule.remove_at, "")
        .when(col("value").rlike(r"^\p{N}"), "[number]")
        .when(col("value").rlike(r"^\p{Lu}"), "[name]")
        .otherwise("[word]")
    )
    return matches.join(disclosures, ["text_key", "term"]).withColumn(
        "replacement", replacement
    )


def _findings(docs: DataFrame, rule: DisclosureConfig) -> DataFrame:
    """Return the key of each text containing PII, with a struct of its ``spans`` and ``edits``."""
    texts = docs.select(text_key().alias("text_key"), "text")
    candidates = materialize(texts.filter(_may_contain_entity(rule)))
    mentions = _find_entity_mentions(candidates, rule)
    entity_spans = mentions.withColumn("replacement", format_string("[%s]", "kind"))
    span_cols = ["text_key", "kind", "start", "end", "replacement"]
    term_spans = _find_disclosing_terms(texts, candidates, mentions, rule)
    spans = entity_spans.select(span_cols).union(term_spans.select(span_cols))
    ranked = spans.withColumn("rank", array_position(lit(list(PII_KINDS)), col("kind")))
    sorted_spans = sort_array(collect_list(struct("rank", "kind", "start", "end")))
    findings = struct(
        transform(sorted_spans, lambda span: span.dropFields("rank")).alias("spans"),
        collect_edits().alias("edits"),
    )
    return (
        with_covered_offset(ranked, "rank")
        .filter((col("kind") != "term") | (col("end") > col("covered")))
        .groupBy("text_key")
        .agg(findings)
    )


def _with_pii_matches(docs: DataFrame, rule: DisclosureConfig, name: str) -> DataFrame:
    join_key = unique_column_name(docs, "_text_key")
    with working_tables(docs.sparkSession) as keep:
        findings = keep(_findings(docs, rule).toDF(join_key, name))
    keyed = docs.withColumn(join_key, text_key())
    if is_broadcastable(findings):
        return keyed.join(broadcast(findings), join_key, "left").drop(join_key)
    joined = (
        keyed.filter(_may_contain_entity(rule))
        .join(findings, join_key, "left")
        .drop(join_key)
    )
    return joined.union(
        docs.filter(~_may_contain_entity(rule)).withColumn(name, lit(None))
    )


def with_personal_data(
    docs: DataFrame, rule: DisclosureConfig = DisclosureConfig()
) -> DataFrame:
    """Add the PII ``spans`` found in each full text, and the ``sanitised`` text.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Spans are sorted
    in ``PII_KINDS`` order, then by start. Identifiers are the leftmost non-overlapping matches of
    each kind that pass validation, and are replaced with ``[kind]``. Spans of different kinds may
    overlap; the earliest span, then the longest, determines their replacement. A disclosing term is
    replaced throughout every text that mentions its entity. Texts without entities are unchanged.

    Null and empty texts have no spans and are unchanged. Results depend on the text, not the ID.
    Duplicate texts and rows count towards the probabilities, but count only once towards
    ``min_texts`` and the significance test. Empty input produces empty output.
    """
    findings_col = unique_column_name(docs, "_findings")
    new_cols = {
        "spans": coalesce(col(findings_col).spans, array().cast(_SPANS_SCHEMA)),
        "sanitised": apply_edits(col("text"), col(findings_col).edits),
    }
    return (
        _with_pii_matches(docs, rule, findings_col)
        .withColumns(new_cols)
        .drop(findings_col)
    )


def sanitise(docs: DataFrame, rule: DisclosureConfig = DisclosureConfig()) -> DataFrame:
    """Sanitise ``text`` as described in ``with_personal_data``, keeping all rows and columns."""
    findings_col = unique_column_name(docs, "_findings")
    sanitised = apply_edits(col("text"), col(findings_col).edits)
    return (
        _with_pii_matches(docs, rule, findings_col)
        .withColumn("text", sanitised)
        .drop(findings_col)
    )
