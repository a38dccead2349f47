"""Small synthetic corpora and shared test helpers."""

import random
import re
from collections import Counter
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wakeline.sources.tables import create_literal_df

SCHEMA = "doc_id long, text string, lang string, source string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")

# The operators' output and intermediate column names, which may collide with input columns.
CONFLICTING_COLUMNS = (
    "row ref group own id tie_break digest serial winner kept score size salt _salt key node n "
    "copies counts level stratum target position draw seed spans anchor start col"
).split()


def generate_text(seed: int, n_words: int, alphabet: str = "aeioulmnrst") -> str:
    """Generate lines of random words, with negligible overlap between different seeds."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n_words)
    )
    return "".join(
        word + (" " if (i + 1) % 12 else ".\n") for i, word in enumerate(words)
    ).strip()


def mutate_text(text: str, seed: int, n_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


# Covers nulls in each column; empty, blank and very long texts; and duplicate rows and IDs.
EDGE_CASE_ROWS = [
    (9001, None, "en", "web"),
    (9002, "", "en", "web"),
    (9003, " \t\r\n\x0b\x0c", None, "blank"),
    (9004, generate_text(9004, 70), None, None),
    (None, generate_text(9005, 70), "en", "web"),
    (None, generate_text(9004, 70), "en", "web"),
    (None, None, None, None),
    (9006, generate_text(9006, 60_000), "en", "books"),
    (9007, generate_text(9007, 80), "en", "web"),
    (9007, generate_text(9007, 80), "en", "web"),
    (9008, generate_text(9008, 60), "en", "web"),
    (9008, generate_text(9009, 60), "en", "web"),
    (-(2**63), "Ünï cödé İß ▁mark\x00 😀 日本語　の文", "ja", "Ünï"),
    (2**63 - 1, "one", "en", "web"),
]


def fill_defaults(rows: Iterable[tuple]) -> list[tuple]:
    return [(*row, *(None, None, "en", "web")[len(row) :]) for row in rows]


def table(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from (doc_id, text[, lang[, source]]) rows, plus `CONFLICTING_COLUMNS`."""
    docs = create_literal_df(spark, fill_defaults(rows), SCHEMA).repartition(
        n_partitions
    )
    return docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def to_multiset(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    if isinstance(rows, DataFrame):
        rows = rows.select(*columns or rows.columns).collect()
    return Counter(map(tuple, rows))


def query_multiset(query: str, docs: DataFrame) -> Counter:
    with duckdb.connect() as conn:
        conn.register("documents", docs.select("doc_id", "text").toArrow())
        return to_multiset(conn.sql(query).fetchall())


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
