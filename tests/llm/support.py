"""Texts that are made up for the tests, awkward ones included, and tables of them."""

import re
from random import Random

from pyspark.sql.functions import expr, lit

from starmill.session import create_local_dataframe

_SYLLABLES = "ka lo mi ne ru sa te vi do fu ba zé ñu ör".split()


def generate_text(seed: int, n_words: int = 120) -> str:
    rng = Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "ÀÉ İ ß not split \x1c\x00 \u0085 👩‍👩‍👧 漢字かな ▁ <|endoftext|>",
    "it's  they'll \n\n  12 345,6 ...!? 　 x  \n y  ",
    "a b c a b c a b\nsame line\nsame line\r\n \n \nsame line",
    "# $%& |<>| *",
    "x" * 20_000,
    "7" * 6000 + " " * 3000 + "-" * 3000,
    generate_text(0, 60_000),
]
# Also includes a duplicate row, an ID with conflicting texts, and rows with null IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (4, "Two WORDS"),
    (3, "other"),
    (None, "one"),
    (None, None),
]


def documents(spark, rows, clashing=()):
    """Build a documents DataFrame with a dotted column name and any ``clashing`` columns."""
    extra_columns = {name: lit("clash") for name in clashing} | {
        "odd.name": expr("map(1, 2)")
    }
    return (
        create_local_dataframe(spark, rows, "doc_id bigint, text string")
        .repartition(3)
        .withColumns(extra_columns)
    )


def split_words(text: str | None, lower: bool = False) -> list[str]:
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)
