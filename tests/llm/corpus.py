"""Small synthetic test corpora in artificial languages."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "north": "ka ri to sen mu ha ki no ra shi yo te".split(),
    "south": "ção le ma ré vo qui da lu pe ña ro si".split(),
    "west": "ach ten ver lich ung st ein ba ge ö zu keit".split(),
    "east": "да ни по ско ле ру ва ми то же".split(),
}

# Column names that the operators use for output or intermediate results.
CONFLICTING_COLUMN_NAMES = (
    "score count size label quality key row node root bucket band block tokens spans start end term line kind entity "
    "place n_words kept copies target taken rank digest signature doc_key item_id words failures origin lang_pred "
    "document draw value first"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "x",
    "One two",
    "ONE TWO",
    "one two three\x1cfour",
    "É é İ ß ẞ \x00 a\x00",
    "😀 𝒳 😀 𝒳 😀",
    "w" * 100,
    "w" * 99 + "v",
    "a\n\na\r\na\n a",
    "12345 !!! ...",
]


def generate_text(rng: random.Random, num_words: int, language: str = "north") -> str:
    """Generate random words of up to four syllables, grouped into sentences and lines."""
    parts = []
    for i in range(num_words):
        word = "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        parts += [
            word.capitalize() if i % 9 == 0 else word,
            {8: ". ", 17: ".\n"}.get(i % 18, " "),
        ]
    return "".join(parts).strip()


def with_edge_case_rows(
    texts: Iterable[str | None],
) -> list[tuple[int | None, str | None]]:
    """Build (id, text) rows, adding edge-case texts, a duplicate row, and duplicate, null and negative IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, "another text under a used id"),
        (None, rows[2][1]),
        (None, None),
        (-5, "below zero"),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a DataFrame with up to three partitions and extra columns whose names collide with the operators' own."""
    df = spark.createDataFrame(rows, schema).coalesce(3)
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def lower(text: str | None) -> bytes:
    """Encode as UTF-8 and lowercase ASCII letters only. The resulting bytes split only on ASCII whitespace."""
    return (text or "").encode().lower()


def sort_rows(rows: Iterable) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
