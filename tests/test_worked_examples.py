"""Check every query with an exact result against hand-calculated examples, including boundary cases."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import INPUT_TABLES, arrow_table, assert_same, rows
from tests.test_queries_match_sql import QUERIES_WITH_SQL
from tests.worked_examples import EXAMPLES, Example


@pytest.fixture(scope="module")
def worked_results(request, spark, tmp_path_factory):
    """Yield a future per selected example. They run concurrently because a single example leaves most cores idle."""

    def run_example(folder: Path, example: Example) -> list[tuple]:
        for spec in INPUT_TABLES:
            pq.write_table(
                arrow_table(spec, example.tables.get(spec.name, [])),
                folder / f"{spec.name}.parquet",
            )
        return rows(example.query(spark, str(folder)), *example.columns)

    selected = [
        item for item in request.session.items if "worked_results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        item.nodeid: pool.submit(
            run_example, tmp_path_factory.mktemp("example"), **item.callspec.params
        )
        for item in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "example", EXAMPLES, ids=lambda example: example.query.__name__
)
def test_worked_example(request, worked_results, example):
    assert_same(worked_results[request.node.nodeid].result(), example.expected)


def test_every_query_with_reference_sql_has_worked_example():
    assert {query for query, _ in QUERIES_WITH_SQL} <= {
        example.query for example in EXAMPLES
    }
