import os
import uuid
from pathlib import Path

import pytest

from tests.odd_tables import EdgeCaseTables, write_tables
from tests.support import LARGE_DATA_CONF, settings
from townsift.session import build_session
from townsift.sources import markup


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the test tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def small_parser(monkeypatch):
    """Fail any task that parses a batch of pages larger than 2 MB, excluding the batch's last page."""
    original_read_pages = markup.read_pages

    def read_pages_with_limit(html, selections):
        if html[:-1].nbytes > 2 * 1024**2:
            raise MemoryError(f"{html.nbytes} bytes of HTML at once")
        return original_read_pages(html, selections)

    monkeypatch.setattr(markup, "read_pages", read_pages_with_limit)


@pytest.fixture(scope="session")
def odd_tables() -> dict[str, list[tuple]]:
    return EdgeCaseTables(seed=1).build()


@pytest.fixture(scope="session")
def odd_dir(spark, odd_tables, tmp_path_factory) -> Path:
    return write_tables(tmp_path_factory.mktemp("odd"), odd_tables)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> Path:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def namespace() -> str:
    return f"test_{uuid.uuid4().hex}"
