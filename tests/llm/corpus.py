"""Small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_rows
from vitrine.session import create_small_dataframe

DOCUMENTS = "doc_id bigint, text string, source string"

# Names of the operators' intermediate and output columns, plus SQL identifier edge cases.
CONFLICTING_COLUMN_NAMES = (
    *"identity original kept verdict draw key size length score spans row host count".split(),
    *"fingerprint recipe copies n_words start offset sequence_id _0 _salt TEXT a.b kept".split(),
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(nb_words: int, seed: int) -> str:
    """Generate random words. Texts from different seeds share no long word sequence."""
    rng = random.Random(seed)
    syllables = "ba de fi go ku la me ni po ru sa te vi zo ré ün".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(nb_words)
    )
    return " ".join(words)


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, ties and duplicates."""
    long_text = prose(40_000, 1)
    shared_text = prose(120, 2)
    return [
        (1, None, "a"),
        (2, "", "a"),
        (3, " \t\r\n\v\f ", None),
        (4, "one", "b"),
        (5, "One  TWO", "b"),
        (6, "no break em \x1c É 😀 \0 <|endoftext|> it's", "é"),
        (7, long_text, "a"),
        (8, long_text + " end", "b"),
        (9, shared_text, "c"),
        (9, shared_text, "c"),
        (9, prose(90, 3), "c"),
        (10, shared_text, None),
        (None, shared_text, "c"),
        (None, prose(70, 4), None),
        (None, None, None),
        (-(2**63), "x" * 100_000, "a"),
        (2**63 - 1, "spam eggs\n" * 500, "b"),
        (11, "\n".join([prose(30, 5), shared_text, "", " ", prose(30, 5), " "]), "a"),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_small_dataframe(spark, rows, DOCUMENTS)


def make_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return documents(
        spark, [(doc_id, text, "web") for doc_id, text in enumerate(texts)]
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(f"extra {name}").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return collect_rows(
        pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    )


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the columns, types and rows match DuckDB's result for `sql` on the documents."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        expected = pa.table(connection.sql(sql))
    actual = actual_df.toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(actual, collect_rows(expected))
