"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.frames import create_local_df

SYLLABLES = {
    "north": "sk ar fj or un dr ik vo".split(),
    "south": "la mi ño ca re ta be lu".split(),
    "east": "ка ро ми ту на ле зо ви".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "a",
    "\x00",
    "😀 é 漢字\r\n İß",
    "same text",
    "same text",
]


def make_corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of the texts with sequential ``doc_id`` values starting at 0."""
    return create_local_df(spark, enumerate(texts), "doc_id long, text string")


def collect_by_id(df: DataFrame, column: str) -> list:
    """Collect one column as a list, ordered by ``doc_id``."""
    return df.toArrow().sort_by("doc_id")[column].to_pylist()


def collect_spans_by_id(df: DataFrame, column: str = "spans") -> list[list[tuple]]:
    return [
        [tuple(span.values()) for span in spans] for spans in collect_by_id(df, column)
    ]


def generate_sentence(
    pick: random.Random, num_words: int = 12, language: str = "north"
) -> str:
    words = (
        "".join(pick.choices(SYLLABLES[language], k=pick.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(words).capitalize() + "."


def prose(pick: random.Random, lines: int = 4, language: str = "north") -> str:
    return "\n".join(
        generate_sentence(pick, pick.randint(5, 25), language) for _ in range(lines)
    )


def junk(pick: random.Random, lines: int = 4) -> str:
    """Generate low-quality text by corrupting the casing and word separators of prose."""
    change_case = pick.choice([str.upper, str.lower])
    return change_case(prose(pick, lines)).replace(
        " ", pick.choice(["!! ", " | ", "$$$ "])
    )


def generate_random_texts(
    fragments: list[str], count: int, longest: int = 14
) -> list[str]:
    """Generate ``count`` texts, each a concatenation of up to ``longest`` random fragments."""
    rng = random.Random(0)
    return [
        "".join(rng.choices(fragments, k=rng.randint(1, longest))) for _ in range(count)
    ]
