import os
import uuid
from contextlib import contextmanager
from pathlib import Path

import pytest

from tests.awkward_data import write_edge_case_data, write_empty_data
from vanelake.plans.workspace import Workspace
from vanelake.session import build_session
from vanelake.sinks.tables import Table

# Test jobs are too short to benefit from the optimizing JIT compiler.
SMALL_JOB_JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Python workers need to import the package and the tests' service stubs.
    search_path = [str(Path(__file__).parent.parent), os.environ.get("PYTHONPATH")]
    os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, search_path))
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": SMALL_JOB_JAVA_OPTIONS,
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Results must not depend on the session time zone, so test with an unusual one.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def work(spark):
    return Workspace(spark)


@pytest.fixture
def stage_sizes(spark):
    """Return a function that runs a job and lists the task count of each stage."""
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()

    def get_stage_task_counts(job):
        group_id = uuid.uuid4().hex
        sc.setLocalProperty("spark.jobGroup.id", group_id)
        try:
            job()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
        stages = (
            tracker.getStageInfo(stage_id)
            for job_info in jobs
            for stage_id in job_info.stageIds
        )
        return [stage.numTasks for stage in stages if stage]

    return get_stage_task_counts


@pytest.fixture
def crash(monkeypatch):
    """Return a context manager that injects and expects a failure after the first write to a table.

    If ``rows`` is set, at most that many rows are written, simulating a partial write.
    """
    original_insert = Table.insert

    @contextmanager
    def fail_after_write(table, rows=None):
        def insert_then_fail(self, df):
            if self.name != table.name:
                return original_insert(self, df)
            original_insert(self, df if rows is None else df.limit(rows))
            raise RuntimeError("made-up crash")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="made-up crash"
        ):
            patch.setattr(Table, "insert", insert_then_fail)
            yield

    return fail_after_write


@pytest.fixture(scope="session")
def sample_data():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_edge_case_data(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_empty_data(tmp_path_factory.mktemp("empty"))
