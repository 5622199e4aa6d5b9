import os
import uuid

import pytest

from oddspulse.operators.ordered import SLICE_ROWS_SETTING
from oddspulse.session import build_session
from oddspulse.sources.store import Store
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _test_data_path(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return _test_data_path("sf0.001")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return _test_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_tables(data_dir)
    return data_dir


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def settings(spark):
    """Override Spark session settings for the duration of a test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(params=["whole groups", "sliced groups"])
def either_plan(request, settings) -> None:
    """Run a test twice: with plain window functions, and with groups of more than three rows split into slices."""
    if request.param == "sliced groups":
        settings({SLICE_ROWS_SETTING: "3"})


@pytest.fixture
def stages_of(spark):
    """Provide a function that runs a job and returns its stage metrics."""
    sc = spark.sparkContext

    def collect_stage_metrics(job) -> list:
        job_group = uuid.uuid4().hex
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            job()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        stage_ids = {
            stage_id
            for job_id in tracker.getJobIdsForGroup(job_group)
            for stage_id in tracker.getJobInfo(job_id).stageIds
        }
        return [
            sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            for stage_id in stage_ids
            if tracker.getStageInfo(stage_id)
        ]

    return collect_stage_metrics
