"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from kerbwatch.jobs import discover_jobs
from kerbwatch.operators import sweeps
from kerbwatch.scale.sizing import RANGE_ROWS_SETTING
from kerbwatch.session import build_session
from kerbwatch.store.warehouse import Warehouse
from tests.odd_tables import generate_edge_case_tables
from tests.rows import NETWORK_TABLES
from tests.support import configured, collect_rows, write_tables


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session in a time zone far from UTC and the study's, to expose time zone bugs."""
    options = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.log.level": "ERROR",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", options)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_town() -> str:
    """Return the path to the small dataset (a few thousand observations)."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def town() -> str:
    """Return the path to the medium dataset (about 50,000 observations)."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def city() -> str:
    """Return the path to the large dataset (500,000 observations, enough for stable estimates)."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def odd_town(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write tables with nulls, duplicates, ties and extremes, seeded by ``ODD_TABLES_SEED``."""
    tables = generate_edge_case_tables(int(os.environ.get("ODD_TABLES_SEED", "0")))
    return write_tables(tmp_path_factory.mktemp("odd"), **tables)


@pytest.fixture(scope="session")
def empty_town(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a dataset in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def kept(spark: SparkSession, tmp_path: Path) -> Warehouse:
    """Return a warehouse backed by a fresh output directory."""
    return Warehouse(spark, str(tmp_path / "kept"))


@pytest.fixture
def swept_sightings(monkeypatch: pytest.MonkeyPatch) -> Iterator[list[DataFrame]]:
    """Capture the inputs to ``sweeps.collapse_polls``, with a target range size of 25 rows."""
    captured_dfs = []
    collapse_polls = sweeps.collapse_polls

    def spy_collapse_polls(sightings_df: DataFrame, per: list[str]) -> DataFrame:
        captured_dfs.append(sightings_df)
        return collapse_polls(sightings_df, per)

    monkeypatch.setattr(sweeps, "collapse_polls", spy_collapse_polls)
    with configured({RANGE_ROWS_SETTING: 25}):
        yield captured_dfs


@pytest.fixture
def run(spark: SparkSession, tmp_path: Path) -> Callable[..., list[tuple]]:
    """Return a helper that runs a named job on the given rows and collects selected columns."""

    def run_job(
        name: str, columns: str, arrange: Callable = sorted, **tables: list[dict]
    ) -> list:
        input_dir = write_tables(tmp_path / name, **NETWORK_TABLES, **tables)
        rows = collect_rows(
            discover_jobs()[name](spark, input_dir).select(*columns.split())
        )
        return arrange(tuple(row.values()) for row in rows)

    return run_job
