from __future__ import annotations

import gzip
import os
from pathlib import Path

import pytest

from quayside import build_session
from quayside.sources.stage import Stage
from quayside.tables.workspace import Workspace

pytest.register_assert_rewrite("tests.oracle")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # A half-hour UTC offset with DST exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("quayside-tests", local_cores=8, settings=settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def workspace(spark) -> Workspace:
    return Workspace(spark, "test")


@pytest.fixture
def stage(spark, tmp_path) -> Stage:
    return Stage(spark, str(tmp_path / "stage"))


@pytest.fixture
def deliver(stage):
    """Return a function that atomically writes the given lines to a file in the stage."""

    def write_file(path: str, *lines: str, line_end: str = "\n") -> None:
        target_path = Path(stage.root, path)
        target_path.parent.mkdir(parents=True, exist_ok=True)
        content = "".join(line + line_end for line in lines).encode()
        temp_path = target_path.with_name(".uploading")
        temp_path.write_bytes(
            gzip.compress(content, mtime=0) if path.endswith(".gz") else content
        )
        temp_path.replace(target_path)

    return write_file


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings until the test ends."""
    original_settings = {}

    def override_settings(settings: dict[str, object]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def like_a_cluster(configure):
    """Disable partition coalescing and broadcast joins so small inputs run like large ones."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
