"""Builders for small test corpora. All texts, names and numbers are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Each synthetic language's stop words, and the syllables used to generate its other words.
LANGUAGES = {
    "en": ("the of and to is", "th er on an ing st wh ble"),
    "de": ("der die und von ist", "en ch ung keit sch pf ü ver"),
    "fr": ("de la le et les", "é ou ai eau ment que è ier"),
    "es": ("de la que el los", "ción os ñ ado ll rr ez í"),
}
# Names that the operators use for temporary columns.
INTERNAL_COLUMNS = (
    "_record _row_key _text_key _findings _plan _copy _item _url _winners _slice row_key text_key "
    "row_no id node set size count key draw before plan kind term token action regex group item "
    "bin block weight fingerprint vector partial _lot lot row copy copies odd.name"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_prose(rng: random.Random, num_words: int, lang: str = "en") -> str:
    """Generate random text with stop words, punctuation and line breaks."""
    stop_words, syllables = (part.split() for part in LANGUAGES[lang])

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(stop_words)
        return "".join(rng.choices(syllables, k=rng.randint(3, 5)))

    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1], k=num_words)
    return "".join(generate_word() + separator for separator in separators).strip()


def make_documents(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame. Each row fills the leading columns; the rest are null."""
    padded = [(*row, *[None] * (5 - len(row))) for row in rows]
    return spark.createDataFrame(
        spark.sparkContext.parallelize(padded, num_partitions), SCHEMA
    )


def with_colliding_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns(
        {name: lit("mine") for name in (*INTERNAL_COLUMNS, *extra_columns)}
    )


def assert_colliding_columns_preserved(row) -> None:
    assert [row[name] for name in INTERNAL_COLUMNS] == ["mine"] * len(INTERNAL_COLUMNS)


def brute_force_components(
    ids: Sequence[int | None], is_linked: Callable[[int, int], bool]
) -> list[tuple]:
    """Compare all pairs and return each row's component ID (smallest reachable ID) and degree."""
    components = [{row} for row in range(len(ids))]
    degrees = [0] * len(ids)
    for i, j in combinations(range(len(ids)), 2):
        if is_linked(i, j):
            degrees[i] += 1
            degrees[j] += 1
            if components[i] is not components[j]:
                merged = components[i] | components[j]
                for row in merged:
                    components[row] = merged
    component_ids = [
        min({ids[row] for row in component} - {None}, default=None)
        for component in components
    ]
    return list(zip(component_ids, degrees))


def capture_returned_rows(monkeypatch, module, name: str) -> list:
    """Spy on a module's function and return a list that accumulates the rows of its results."""
    rows, original = [], getattr(module, name)

    def spy(*args) -> DataFrame:
        result = original(*args)
        rows.extend(result.collect())
        return result

    monkeypatch.setattr(module, name, spy)
    return rows
