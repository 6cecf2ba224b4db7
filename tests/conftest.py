import os
from pathlib import Path

import pytest

from tenorbook import LoanBook, build_session
from tests.books import write_edge_case_book, write_book


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            # Tests run a lot of code on few rows, so the optimizing JIT compiler (C2) is not worth its overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.codegen.useIdInClassName": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # Use a large UTC offset to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a realistic sample loan book of about 7,700 contracts."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_book(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_book(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def make_book(spark, tmp_path_factory):
    """Return a factory that writes the given rows to a temporary directory and loads them as a `LoanBook`."""
    return lambda *tables, **kwargs: LoanBook(
        spark, write_book(tmp_path_factory.mktemp("book"), *tables, **kwargs)
    )
