"""Builders for small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from oddspulse.llm.corpus import TABLES
from tests.support import assert_same, rows

ARROW_TYPES = {"bigint": pa.int64(), "string": pa.string()}


def table(spark: SparkSession, ddl: str, records: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of bigint and string columns, padding short records with nulls."""
    schema = pa.schema(
        (name, ARROW_TYPES[dtype]) for name, dtype in map(str.split, ddl.split(","))
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in records], schema),
        ddl,
    )


def documents(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    return table(spark, TABLES["documents"], records)


def prose(seed: int, num_words: int) -> str:
    """Generate a sequence of random words that is effectively unique to the seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnoé", k=rng.randint(3, 7)))
        for _ in range(num_words)
    )


def split(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `result` has the columns and rows of the DuckDB query. Extra columns are ignored."""
    with duckdb.connect() as connection:
        for name in filter(sql.__contains__, TABLES):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = connection.sql(sql).to_arrow_table()
    actual = result.select(*expected.column_names).toArrow()
    assert actual.schema.types == expected.schema.types
    assert_same(rows(actual), rows(expected))
