import os
import tempfile

import pytest

from mgtables.schemas import INPUT_SCHEMAS
from mgtables.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(app="mgtables-tests", cores="4", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="mgtables-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture
def make_tables(spark, tmp_path):
    """Write small made-up input tables (all twelve; unnamed ones empty) and return their folder."""

    def make(**tables):
        folder = tmp_path / "tables"
        for name, schema in INPUT_SCHEMAS.items():
            rows = tables.get(name, [])
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(str(folder / f"{name}.parquet"))
        return str(folder)

    return make


@pytest.fixture
def writer_log(spark):
    """What Spark logs while it writes a folder for each value of a column; it says there when a task turns to sorting."""
    name = "org.apache.spark.sql.execution.datasources.DynamicPartitionDataConcurrentWriter"
    log4j, said = spark._jvm.org.apache.logging.log4j, spark._jvm.java.io.StringWriter()
    appender = log4j.core.appender.WriterAppender.createAppender(None, None, said, "writer_log", False, True)
    appender.start()
    logger = log4j.LogManager.getLogger(name)
    former = logger.getLevel()
    log4j.core.config.Configurator.setLevel(name, log4j.Level.INFO)
    logger.addAppender(appender)
    yield said
    logger.removeAppender(appender)
    log4j.core.config.Configurator.setLevel(name, former)
