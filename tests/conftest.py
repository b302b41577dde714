"""Shared fixtures for the Spark session and the test input and output folders."""

from __future__ import annotations

from dataclasses import replace

import pytest

from stockwright.session import build_session
from stockwright.settings import DEFAULTS
from stockwright.sources.schemas import SCHEMAS
from tests.disturb import write_fuzzed_copy
from tests.support import append_table_files, sample


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        # A zone with DST and a large UTC offset exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def disturbed(spark, tmp_path_factory):
    """Return a folder of sample tables fuzzed with nulls, duplicates and extreme values."""
    return write_fuzzed_copy(
        sample("sf0.01"), tmp_path_factory.mktemp("disturbed"), seed=1
    )


@pytest.fixture
def settings(tmp_path):
    """Return the default settings with a per-test output folder."""
    return replace(DEFAULTS, output_dir=str(tmp_path / "output"))


@pytest.fixture
def inputs(spark, tmp_path_factory):
    """Return a factory that writes an input folder from rows by table name. Other tables are empty."""

    def create_input_folder(**tables):
        return append_table_files(
            tmp_path_factory.mktemp("input"), **{**dict.fromkeys(SCHEMAS, ()), **tables}
        )

    return create_input_folder
