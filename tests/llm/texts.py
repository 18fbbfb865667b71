"""Builders for small test corpora. All words and texts are synthetic."""

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from cartflow.operators.groups import create_small_dataframe
from cartflow.statements import build_statement

Document = tuple[int | None, str | None, str | None]

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = (
    "row block copies copy count digest document draw fingerprint hash ids kept key label "
    "n_lines n_words node owner score size start target turn weight _block odd.name"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_sentence(
    seed: object, num_words: int, alphabet: str = "abcdefghiklmnoprstuvé"
) -> str:
    """Generate a sentence of random words. Different seeds have no phrases in common."""
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )
    return " ".join(words) + "."


def replace_words(text: str, seed: object, num_replacements: int) -> str:
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in random.Random(str(seed)).sample(range(len(words)), num_replacements):
        words[index] = random_sentence((seed, index), 1)
    return " ".join(words)


def make_documents(
    texts: Iterable[str | None], source: str | None = "web"
) -> list[Document]:
    return [(doc_id, text, source) for doc_id, text in enumerate(texts)]


def make_edge_case_documents() -> list[Document]:
    """Build documents with nulls in each column, blank or long texts, and duplicate rows and ids."""
    duplicate = (
        7,
        f"{random_sentence('twice', 90)}\n\n{random_sentence('again', 40)}\r\n",
        "web",
    )
    return [
        (1, None, "web"),
        (2, "", None),
        (3, " \t\n\x0b", "books"),
        (None, random_sentence("no id", 80), "books"),
        (None, None, None),
        (
            5,
            "\n".join(random_sentence(("long", line), 60) for line in range(500)),
            "web",
        ),
        (6, "x" * 70_000, "Web"),
        duplicate,
        duplicate,
        (8, random_sentence("one of two", 70), "木"),
        (8, random_sentence("the other", 70), "木"),
        (-9, "木   ñ 🙂 <|endoftext|> it's\x00 12,5", ""),
    ]


def documents(
    spark: SparkSession, rows: list[Document], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame with an extra column for each of ``CLASHING_NAMES``."""
    df = create_small_dataframe(spark, rows, "doc_id long, text string, source string")
    extra_columns = [lit(f"own {name}").alias(name) for name in CLASHING_NAMES]
    n_chars = length("text").cast("long").alias("n_chars")
    return df.repartition(partitions).select("*", n_chars, *extra_columns)


def assert_input_columns_preserved(result_df: DataFrame, input_df: DataFrame) -> None:
    """Assert that the schema and extra column values are unchanged and ``n_chars`` is correct."""
    assert result_df.dtypes == input_df.dtypes
    for row in result_df.collect():
        assert [row[name] for name in CLASHING_NAMES] == [
            f"own {name}" for name in CLASHING_NAMES
        ]
        assert row.n_chars == (None if row.text is None else len(row.text))


def run_named_query(data_dir: str, name: str) -> pa.Table:
    """Run a named SQL statement in DuckDB against the documents in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return pa.table(connection.sql(build_statement(name)))
