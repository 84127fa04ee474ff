"""Tests for PII detection against reference regexes. All names and numbers are synthetic."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from functools import cache
from math import log2

import pytest

from punctua.llm import pii
from punctua.llm.pii import DisclosureConfig, sanitise, with_personal_data
from punctua.llm.queries import personal_data, read_table
from tests.comparing import get_query_plan, rows_of
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    make_documents,
    generate_prose,
    capture_returned_rows,
    with_colliding_columns,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CARD = "4111 1111 1111 1111"


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    luhn_sum = sum(
        sum(divmod(digit << index % 2, 10)) for index, digit in enumerate(digits[::-1])
    )
    return {
        "email": lambda: True,
        "ip": lambda: all(int(octet) <= 255 for octet in value.split(".")),
        "card": lambda: 16 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": lambda: 8 <= len(digits) <= 15,
    }[kind]()


def find_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match.group())
    ]


def masked(text):
    parts, masked_end = [], 0
    for kind, start, end in sorted(
        find_pii_spans(text), key=lambda span: (span[1], -span[2])
    ):
        if start >= masked_end:
            parts += [text[masked_end:start], f"[{kind}]"]
        masked_end = max(masked_end, end)
    return text and "".join(parts) + text[masked_end:]


def test_detected_identifiers_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        *"@.+-( )_é🚌\n",
        "a",
        "0",
        "256",
        "x.org",
        "a@b.c",
        "1.2.3.4",
        "+1 555 0100",
        CARD,
    ]
    texts = [
        *["".join(rng.choices(fragments, k=rng.randrange(1, 25))) for _ in range(400)],
        *[
            None,
            "",
            "a@b.c_d@e.f",
            "1.2.3.4.5.6.7.8",
            "999.1.1.1.1",
            f"{'0' * 30}1.2.3.4",
        ],
        *[
            f"{'9' * 30}.2.3.4",
            "4111 1111 1111 1112",
            f"1 {CARD}",
            "é" * 510 + "a@b.c 1.1.1.1",
        ],
        " ".join(f"ü{n} m{n}@example.org" for n in range(5000)),
    ]
    rows = [*enumerate(texts), (2, texts[2]), (None, CARD)]
    docs = with_colliding_columns(make_documents(spark, rows), "spans", "start")
    result = with_personal_data(docs, DisclosureConfig(min_texts=1000))
    assert "Python" not in get_query_plan(result).replace("applySchemaToPythonRDD", "")
    actual = result.collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert list(map(tuple, row.spans)) == find_pii_spans(row.text)
        assert row.sanitised == masked(row.text)
    assert_colliding_columns_preserved(actual[0])


def test_long_repetitive_inputs_do_not_hang_or_overflow(spark):
    prefixes = [
        "a" * 500_000,
        "7" * 500_000,
        "1 " * 200_000 + "x",
        "+1" + "(" * 200_000,
    ]
    rows = [(n, f"{prefix} a@b.c") for n, prefix in enumerate(prefixes)] + [
        (4, "a@b" + ".c" * 100_000)
    ]
    cleaned = rows_of(sanitise(make_documents(spark, rows)).select("doc_id", "text"))
    assert cleaned == [
        *enumerate(f"{prefix} [email]" for prefix in prefixes),
        (4, "[email]"),
    ]


@pytest.fixture(scope="module")
def telling(spark):
    """Return the filler text and sanitised rows by doc_id for a corpus with known disclosure risks.

    The email address occurs in 4 of 128 documents, an information content of 5 bits. "Zorvik"
    only co-occurs with it and discloses all 5. "Ulmstead" occurs once more and discloses
    5 - log2(5/4), a ratio of 0.94. "violin" is in 16 documents and discloses 3, a ratio of 0.6.
    """
    rng = random.Random(2)
    filler = generate_prose(rng, 200)
    texts = [
        f"n{n} Zorvik of Ulmstead, violin, ZV@example.org {filler} zorvik"
        for n in range(4)
    ]
    texts += ["Ulmstead is a town"] + [f"a violin n{n}" for n in range(12)]
    texts += ["only copies say Quellmar with q@example.org"] * 5
    texts += [f"n{n} takes velotrin for Grey Fever" for n in range(3)]
    texts += [f"{filler} of for takes n{n}" for n in range(128 - len(texts))]
    config = DisclosureConfig(listed=("grey fever",))
    rows = with_personal_data(make_documents(spark, enumerate(texts)), config).collect()
    return filler, {row.doc_id: row for row in rows}


def test_terms_are_removed_or_generalised_by_disclosure_risk(telling):
    filler, rows = telling
    assert rows[1].sanitised == f"n1  of [name], violin, [email] {filler} "
    assert [span.kind for span in rows[1].spans] == ["email", "term", "term", "term"]
    assert tuple(rows[1].spans[1]) == ("term", 3, 9)


def test_texts_without_protected_entities_are_unchanged(telling):
    _, rows = telling
    non_pii_rows = [rows[doc_id] for doc_id in (*range(4, 17), *range(25, 128))]
    assert all(row.sanitised == row.text and not row.spans for row in non_pii_rows)


def test_duplicates_do_not_add_support_and_listed_names_are_redacted(telling):
    _, rows = telling
    assert rows[17].sanitised == "only copies say Quellmar with [email]"
    assert rows[22].sanitised == "n0 takes  for [listed]"


def sanitised(spark, texts):
    cleaned = sanitise(make_documents(spark, enumerate(texts)))
    return [text for _, text in rows_of(cleaned.select("doc_id", "text"))]


def test_redacts_terms_regardless_of_distance_from_entity(spark):
    """The email address occurs in 8 of 256 documents, an information content of 5 bits.

    "Zorvik" is close to it in three of them, and the other terms in none. "Ulmstead" is in 15
    documents, a disclosure ratio of 0.82, and "violin" in 17, a ratio of 0.78.
    """
    filler = "and so on " * 200
    texts = [
        f"n{n} Quellmar Ulmstead violin {filler}Zorvik zv@example.org" for n in range(3)
    ]
    texts += [
        f"n{n} Quellmar Ulmstead violin Zorvik {filler}zv@example.org"
        for n in range(3, 8)
    ]
    non_pii_texts = [f"Ulmstead n{n}" for n in range(7)] + [
        f"violin n{n}" for n in range(9)
    ]
    non_pii_texts += [f"and so on n{n}" for n in range(232)]
    assert sanitised(spark, texts + non_pii_texts) == [
        *[f"n{n}  [name] violin {filler} [email]" for n in range(3)],
        *[f"n{n}  [name] violin  {filler}[email]" for n in range(3, 8)],
        *non_pii_texts,
    ]


def test_evaluates_long_email_list_without_truncation(spark):
    addresses = " ".join(f"m{n}@example.org" for n in range(5000))
    texts = [f"n{n} Zorvik {addresses}" for n in range(3)]
    texts += [f"n{n} Quellmar m7@example.org" for n in range(3, 6)]
    non_pii_texts = [f"n{n}" for n in range(122)]
    assert sanitised(spark, texts + non_pii_texts) == [
        *[f"n{n} {' [email]' * 5000}" for n in range(3)],
        *[f"n{n}  [email]" for n in range(3, 6)],
        *non_pii_texts,
    ]


def test_duplicates_do_not_prevent_redaction_of_identifying_terms(spark):
    numbers = [*range(5), *[0] * 200]
    texts = [f"n{n} Zorvik zv@example.org" for n in numbers]
    non_pii_texts = [f"n{n}" for n in range(395)]
    assert sanitised(spark, texts + non_pii_texts) == [
        *[f"n{n}  [email]" for n in numbers],
        *non_pii_texts,
    ]


def test_duplicates_do_not_make_chance_cooccurrence_significant(spark):
    """Half of the distinct texts contain the address, so three may share a word by chance."""
    texts = [f"n{n} {'violin' if n < 3 else 'to'} desk@example.org" for n in range(32)]
    texts += [f"n{n} to nobody" for n in range(32)] + ["n0 to nobody"] * 960
    assert sanitised(spark, texts) == list(map(masked, texts))


def expected_sanitised_texts(texts):
    """Sanitise texts of space-separated words and emails by brute force with default thresholds."""
    text_counts = Counter(texts)
    texts_by_term = defaultdict(set)
    texts_by_entity = defaultdict(set)
    for text in text_counts:
        for word in text.split(" "):
            (texts_by_entity if "@" in word else texts_by_term)[word].add(text)

    @cache
    def get_disclosure_ratio(entity, term):
        entity_texts = texts_by_entity[entity]
        term_texts = texts_by_term[term]
        n_entity, n_term, n_both = (
            sum(map(text_counts.get, x))
            for x in (entity_texts, term_texts, entity_texts & term_texts)
        )
        support = len(entity_texts & term_texts)
        expected_support = len(entity_texts) / len(text_counts) * len(term_texts)
        if support < 3 or support * log2(support / expected_support) < log2(
            len(text_counts)
        ):
            return 0
        return 1 + log2(n_both / n_term) / log2(len(texts) / n_entity)

    def redact_word(word, entities):
        if "@" in word:
            return "[email]"
        max_ratio = max(
            (get_disclosure_ratio(entity, word) for entity in entities), default=0
        )
        return "" if max_ratio >= 0.98 else "[word]" if max_ratio >= 0.8 else word

    word_lists = [text.split(" ") for text in texts]
    return [
        " ".join(redact_word(w, [e for e in words if "@" in e]) for w in words)
        for words in word_lists
    ]


@pytest.mark.parametrize(
    "at_scale", [False, True], ids=["broadcast", "shuffled_and_split"]
)
def test_random_corpus_matches_brute_force(spark, monkeypatch, settings, at_scale):
    if at_scale:
        settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
        monkeypatch.setattr("punctua.operators.lookups.MAX_BROADCAST_BYTES", 0)
        monkeypatch.setattr(pii, "PAIRS_PER_PART", 40)
    rng = random.Random(at_scale)

    def generate_text():
        person_ids = rng.sample(
            range(30), rng.choices([0, 1, 2, 8], [60, 20, 10, 1])[0]
        )
        words = [f"m{n}@example.org" for n in person_ids] + [
            f"w{rng.randrange(400)}" for _ in range(4)
        ]
        words += [
            f"{prefix}{n}"
            for n in person_ids
            for prefix in rng.choice(["ab", "abw", "abw", "abw"])
        ]
        return " ".join(rng.sample(words, len(words)))

    texts = [generate_text() for _ in range(300)]
    texts += rng.choices(texts, k=60)
    expected = expected_sanitised_texts(texts)
    assert sum("[word]" in text for text in expected) > 10
    assert sanitised(spark, texts) == expected


def test_avoids_cross_join_of_names_and_emails_in_staff_lists(spark, monkeypatch):
    rng = random.Random(5)
    pages = [rng.sample(range(300), 100) for _ in range(20)]
    texts = [" ".join(f"a{n} b{n} m{n}@example.org" for n in page) for page in pages]
    texts += [f"w{number}" for number in range(200)]
    pairs = capture_returned_rows(monkeypatch, pii, "_pairs")
    assert sanitised(spark, texts) == expected_sanitised_texts(texts)
    assert len(pairs) < 20 * 300 * 100 / 50


def test_empty_input_returns_no_rows(spark):
    assert sanitise(make_documents(spark, [])).collect() == []


def test_sample_matches_reference_regexes(spark, sample):
    texts = dict(
        read_table(spark, sample, "documents").select("doc_id", "text").collect()
    )
    actual = rows_of(personal_data(spark, sample))
    assert len(actual) == len(texts) and any(row[-1] for row in actual)
    for doc_id, *counts, digest, encoded_spans in actual:
        spans = find_pii_spans(texts[doc_id])
        expected = ",".join(":".join(map(str, span)) for span in spans)
        assert counts == [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        assert digest == hashlib.sha256(expected.encode()).hexdigest()
        assert encoded_spans.split(",term:")[0] == expected
