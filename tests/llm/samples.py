"""Small synthetic corpora for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "text_id",
    "digest",
    "row",
    "size",
    "start",
    "shard",
    "words",
    "score",
    "spans",
    "copies",
    "topic",
    "rate",
)


def random_text(
    seed: int, num_words: int, alphabet: str = "abcdefghiklmnoprstuéß"
) -> str:
    """Generate ``num_words`` random words, deterministic for a given ``seed``."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with random word substitutions, insertions and deletions."""
    rng, words = random.Random(seed), text.split(" ")
    for edit in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.choice([0, 1, 1, 1])] = [f"x{seed}y{edit}"] * rng.choice(
            [0, 1, 1, 1]
        )
    return " ".join(words)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, blank, short and very long texts, duplicate rows, and null or duplicate IDs."""
    shared_text = random_text(901, 80)
    return [
        (9001, None),
        (9002, None),
        (9003, ""),
        (9004, " \t\r\n "),
        (9005, "One"),
        (9006, "one"),
        (9007, shared_text),
        (9007, shared_text),
        (9007, random_text(902, 60)),
        (None, shared_text.upper().replace("É", "é")),
        (None, random_text(903, 70)),
        (-5, "日本語 \U0001f600 \x00 tab\there"),
        (9008, f"{random_text(904, 30_000)} {shared_text}"),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], schema_suffix: str = ""
) -> DataFrame:
    """Build a documents DataFrame, adding the ``schema_suffix`` fields and columns that collide with internal names."""
    docs = spark.createDataFrame(
        rows, f"doc_id long, text string{schema_suffix}"
    ).coalesce(3)
    return docs.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples, sorted by ``repr`` for a null-safe ordering."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
