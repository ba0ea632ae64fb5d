"""Small test corpora. All texts are synthetic, generated from random syllables."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couchvote.runtime import create_literal_df

SYLLABLES = {
    "aa": "ka ki ku ta ti tu na ni nu ma mi mu ra ri ru sa si su".split(),
    "bb": "sch ber ung ein lich keit ver ach ö ü ß pf tz ge".split(),
    "cc": "да но ко ми ла ту ре жи ще ю ст пр".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "12 345",
    "x",
    "a\x00b \u00a0 \U0001f600",
    "z" * 300_000,
]
# Null, duplicate and extreme IDs, with both identical and differing texts.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, 9000),
    (None, "kaki tanu"),
    (None, None),
    (2**62, "rami suka"),
    (2**62, "rami suka"),
    (-5, "nunu"),
    (-5, "titi"),
]

# Column names that operators use internally or that need quoting.
CONFLICTING_COLUMN_NAMES = [
    "_key",
    "_hash",
    "_row",
    "_salt",
    "row",
    "count",
    "rank",
    "shard",
    "a.b c",
]


def words(rng: random.Random, n: int, language: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4))) for _ in range(n)
    ]


def generate_text(rng: random.Random, n: int, language: str = "aa") -> str:
    return " ".join(words(rng, n, language))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    tokens = text.split(" ")
    for position in rng.sample(range(len(tokens)), n_edits):
        tokens[position] = generate_text(rng, 1, "bb")
    return " ".join(tokens)


def spaced(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    return create_literal_df(
        spark, rows, f"doc_id bigint, text string{extra_schema and ', '}{extra_schema}"
    )


def with_conflicting_columns(docs: DataFrame, *output_cols: str) -> DataFrame:
    """Add the conflicting columns and ``output_cols``, each with its own name as its value."""
    return docs.withColumns(
        {name: F.lit(name) for name in [*CONFLICTING_COLUMN_NAMES, *output_cols]}
    )


def assert_columns_preserved(rows: Iterable) -> None:
    for row in rows:
        assert len({name.lower() for name in row.__fields__}) == len(row)
        assert all(row[name] == name for name in CONFLICTING_COLUMN_NAMES)
