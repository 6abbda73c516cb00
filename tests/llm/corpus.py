"""Helpers for building small synthetic test corpora, including edge-case rows."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string"
# Column names that the operators use internally or in their output.
CONFLICTING_COLUMN_NAMES = (
    "doc",
    "row",
    "node",
    "score",
    "spans",
    "kept",
    "rate",
    "n_tokens",
    "size",
    "start",
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences and lines of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "Tu",
        "ré",
        "sch",
        "an",
        "ver",
        "ño",
        "is",
        "be",
        "do",
    ]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [". ", ".\n"]) for word in words
    ).rstrip()


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, empty and very long texts, duplicate rows and duplicate IDs."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c"),
        (903, "One"),
        (904, "one"),
        (905, "É é \x1c\x00 日本語 😀 ▁"),
        (906, generate_text(906, 30_000)),
        (907, "x" * 70_000),
        (908, generate_text(908, 90)),
        (908, generate_text(908, 90)),
        (909, generate_text(1, 70)),
        (909, generate_text(2, 70)),
        (None, generate_text(3, 70)),
        (None, None),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns that test for name collisions."""
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    return make_df(spark, rows, schema).repartition(3).withColumns(extra_columns)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def min_id_per_component(
    ids: list[int], edges: set[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum ID in each row's connected component, given edges between row indices."""
    components = [{row} for row in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for row in components[b]:
                components[row] = components[a]
    return [
        min({ids[row] for row in component} - {None}, default=None)
        for component in components
    ]
