"""Synthetic text generators and DataFrame helpers for the corpus tests."""

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import get_physical_plan

_FUNCTION_WORDS = ["the", "of", "and", "to", "a", "in", "is", "that", "it", "for"]
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_prose(seed: int, n_words: int = 120) -> str:
    """Generate sentences of function words and random words. Texts from different seeds share no long passages."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(_FUNCTION_WORDS)
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))

    words = [generate_word() for _ in range(n_words)]
    return " ".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    )


def make_edge_case_texts() -> list[str | None]:
    return [
        None,
        "",
        " \t\n\x0b\x0c\r ",
        "one",
        "One  two\tTHREE\nfour",
        "a b a b a b a b a b",
        "same line\nsame line\n\n \nsame line\r\nsame line",
        "Ärger ärger ÄRGER İstanbul ß é ́ non breaking　space\x85next \x1f\x00 nul",
        "emoji 😀 中文 #*$%&|<> it's 12,5% <|endoftext|>",
        "x" * 30_000,
        "echo " * 20_000,
        generate_prose(0, 40_000),
        generate_prose(1),
    ]


def make_documents_df(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    lang: str | None = "en",
) -> DataFrame:
    rows = list(rows)
    table = pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
            "text": pa.array([text for _, text in rows], pa.string()),
            "lang": pa.array([lang] * len(rows), pa.string()),
            "source": pa.nulls(len(rows), pa.string()),
            "n_chars": pa.array(
                [None if text is None else len(text) for _, text in rows], pa.int64()
            ),
        }
    )
    return spark.createDataFrame(table).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add string columns whose names collide with the operators' internal columns."""
    column_names = (
        "row verdict words count rank kept score features matches found clean position slice_no sort_key tie "
        "component_id n_rows pivot block key address weight text_hash n_words pair part side number shard offset"
    )
    return df.withColumns(
        {name: F.lit(f"own {name}") for name in [*column_names.split(), "dotted.name"]}
    )


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|InArrow", get_physical_plan(df)))
