import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from questlog.operators import records as R
from questlog.sources.tables import event_log
from tests import model


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("questlog-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="questlog-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def sf_mid(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module", params=["sf_small", "odd"])
def world(request, spark):
    folder = request.getfixturevalue(request.param)
    log = event_log(spark, folder)
    records = [r.asDict() for r in log.collect()]
    for r in records:
        r["value"] = bytes(r["value"]) if r["value"] is not None else None
    typed_rows = model.typed_rows(records)
    return folder, log, R.typed_events(log), records, typed_rows


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="questlog-test-")
