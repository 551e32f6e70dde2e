import os
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    from eventflow.session import build_session

    session = build_session("local[4]", "eventflow-tests", {"spark.sql.shuffle.partitions": "8",
                                                            "spark.default.parallelism": "8"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
