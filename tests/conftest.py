"""Shared test fixtures, including the SparkSession and input data directories."""

from __future__ import annotations

import os
from contextlib import contextmanager

import pytest

from changetrail.session import build_session, temporary_settings
from changetrail.storage.filesystem import Location
from changetrail.storage.store import Store
from tests.support.builders import write_tables
from tests.support.messy import generate_messy_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        # Test jobs are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # Use a time zone with daylight saving time, which must not affect any result.
        "spark.sql.session.timeZone": "America/New_York",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("messy"), generate_messy_tables(seed=1))


@pytest.fixture(params=["sample_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "output"))


@pytest.fixture
def many_partitions(spark):
    """Disable automatic broadcast joins and AQE partition coalescing to mimic query plans for large data."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, settings):
        yield


@pytest.fixture
def bytes_read(spark):
    """Yield a function returning total bytes read from local files. Read-ahead is off, as it would inflate the count."""
    file_system = spark._jvm.org.apache.hadoop.fs.FileSystem
    hadoop_conf = file_system.getLocal(spark._jsc.hadoopConfiguration()).getConf()
    original_buffer_size = hadoop_conf.get("io.file.buffer.size")
    hadoop_conf.set("io.file.buffer.size", "512")
    with temporary_settings(spark, {"parquet.hadoop.vectored.io.enabled": "false"}):
        yield lambda: file_system.getGlobalStorageStatistics().get("file").getLong(
            "bytesRead"
        )
    hadoop_conf.set("io.file.buffer.size", original_buffer_size)


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Return a context manager that injects a failure just before or just after a job's first commit."""
    original_create_text = Location.create_text

    @contextmanager
    def inject_commit_failure(after=False):
        def failing_create_text(location, text):
            if after:
                original_create_text(location, text)
            raise OSError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Location, "create_text", failing_create_text)
            yield

    return inject_commit_failure
