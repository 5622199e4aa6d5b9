"""Test data builders and assertion helpers."""

import json
import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from oddspulse import schemas
from oddspulse.plans.changes import upsert_ticks
from oddspulse.schemas import TableSpec

NOW = datetime(2024, 1, 31, tzinfo=UTC)
NAN, INF = math.nan, math.inf

INPUT_TABLES = [
    *schemas.CORE_TABLES,
    schemas.API_RESPONSE,
    schemas.MARKET_UPDATE,
    schemas.TICK_UPDATE,
    schemas.MARKET_REMOVAL,
    schemas.READ_REQUEST,
    schemas.SCORE_PROFILE,
]
ARROW_TYPES = {
    "string": pa.string(),
    "timestamp": pa.timestamp("us", tz="UTC"),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
}


def at(hours: float) -> datetime:
    """Return `NOW` offset by the given number of hours."""
    return NOW + timedelta(hours=hours)


def millis(hours: float) -> int:
    return int(at(hours).timestamp() * 1000)


def market(uid: str, **values) -> dict:
    defaults = {
        "vendor": "poly",
        "question": f"Will {uid} happen?",
        "category": "sports",
        "status": "open",
    }
    return {
        "market_uid": uid,
        "created_at": at(-72),
        "url": f"https://poly.example/{uid}",
        **defaults,
        **values,
    }


def tick(
    uid: str | None, hours: float, price=0.5, volume=10.0, liquidity=100.0
) -> dict:
    return {
        "market_uid": uid,
        "ts": at(hours),
        "price": price,
        "volume_24h": volume,
        "liquidity": liquidity,
    }


def score(uid: str, hours: float, value: float, **values) -> dict:
    return {"market_uid": uid, "run_at": at(hours), "trend_score": value, **values}


def update(update_id: int, hours: float, row: dict) -> dict:
    return {"update_id": update_id, "received_at": at(hours), **row}


def listing(response_id: int, hours: float, body, status: int | None = 200) -> dict:
    """Build a market listing response. The body is serialized to JSON unless it is a string or None."""
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return {
        "response_id": response_id,
        "kind": "markets",
        "fetched_at": at(hours),
        "status_code": status,
        "body": text,
    }


def candles(
    response_id: int,
    hours: float,
    vendor_id: str | None,
    body,
    status: int | None = 200,
) -> dict:
    return {
        **listing(response_id, hours, body, status),
        "kind": "candles",
        "vendor_id": vendor_id,
    }


def arrow_table(spec: TableSpec, records: Iterable[dict]) -> pa.Table:
    schema = pa.schema(
        [(column, ARROW_TYPES[sql_type]) for column, sql_type in spec.types.items()]
    )
    return pa.Table.from_pylist(list(records), schema)


def frame(spark: SparkSession, spec: TableSpec, records: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the schema of `spec`, filling missing fields with null."""
    return spark.createDataFrame(arrow_table(spec, records), spec.ddl)


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect a result as tuples, preserving row order, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(*(table[column].to_pylist() for column in columns or table.column_names))
    )


def assert_same(
    actual: Sequence[tuple], expected: Sequence[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that rows are equal, ignoring order. Floats are compared within `tolerance`, and NaN equals NaN."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}: {actual[:20]}"
    for row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert all(
            _close(a, b, tolerance) for a, b in zip(row, expected_row, strict=True)
        ), f"{row} != {expected_row}"


def run_sql(sql: str, input_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `input_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for spec in INPUT_TABLES:
            if spec.name in sql:
                connection.execute(
                    f"CREATE TABLE {spec.name} AS FROM '{input_dir}/{spec.name}.parquet'"
                )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, sql: str, input_dir: str) -> None:
    actual = result.toArrow()
    expected = run_sql(sql, input_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same(rows(actual), rows(expected))


def data_files(path: str) -> set[str]:
    """Recursively list the data files under `path`."""
    return {str(file) for file in Path(path).rglob("part-*")}


def _sort_key(row: tuple) -> list:
    """Order by non-float values first, so that rounding errors cannot change which rows are compared."""
    exact_key = [
        (value is not None, value)
        for value in (None if isinstance(v, float) else v for v in row)
    ]
    return [
        exact_key,
        [f"{value + 0.0:.5e}" if isinstance(value, float) else "" for value in row],
    ]


def _close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
