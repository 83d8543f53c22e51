"""Small test corpora. All texts, addresses and numbers in these tests are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.corpus import CORPUS_TABLES
from tests.helpers import make_arrow_table, make_df

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = """key row leader fingerprint spans ids words counts kept host path rule verdict block
    bucket start size seed place best keys blocks content""".split() + [
    "a.b",
    "two words",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "one",
    "two  words ",
    "It's we'll  they're\n\n don't, 'tis.x 3.14 1,000",
    "a\u00a0 b\u2003 \u3000 c\u0085 d\x1c e\x0b\x0cf \x00 g",
    "Ünïcödé ÇA, é. ß İı 日本語のテキスト、句読点。 😀👍🏽 𐀀 e\u0301",
    "x  <|endoftext|> y<|endoftext|>\n<s> <0x41> <unk>",
    " " * 37 + "indent" + " " * 17 + "=" * 41,
]


def generate_prose(n_words: int, seed: int) -> str:
    """Generate sentences and lines of synthetic words. Different seeds share no passages."""
    rng = random.Random(seed)
    syllables = "an be con de er for ge in lo me nu or pre qui re sta tion un ver wi é ño".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1], k=n_words)
    return "".join(
        word + separator for word, separator in zip(words, separators)
    ).strip()


def make_edge_case_rows(first_id: int = 1000) -> list[tuple[int | None, str | None]]:
    """Build rows with unusual and very long texts, null IDs, duplicates and an ID collision."""
    texts = [*EDGE_CASE_TEXTS, generate_prose(30_000, 901), "z" * 20_000]
    duplicate_row = (first_id - 1, generate_prose(120, 902))
    shared_id = first_id - 2
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        (shared_id, generate_prose(110, 903)),
        (shared_id, generate_prose(130, 904)),
        (None, generate_prose(100, 905)),
        (None, generate_prose(100, 906)),
        (None, None),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with conflicting columns, in up to three partitions."""
    return with_conflicting_columns(
        make_df(spark, rows, "doc_id long, text string").coalesce(3)
    )


def write_corpus(folder: Path, **tables: Iterable[tuple]) -> str:
    for name, schema in CORPUS_TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def run_corpus_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables."""
    with duckdb.connect() as connection:
        for name in CORPUS_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()
