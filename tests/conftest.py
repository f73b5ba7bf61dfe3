"""Shared fixtures: one local Spark session and helpers to build small tables."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest

from airscore.schema import READINGS_SCHEMA
from airscore.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="airscore-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="airscore-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="airscore-test-")


LOADED = datetime(2020, 1, 2, 3, 0, 0)


def reading(reading_id, city="测试市", station="9001A", obs_date="2020-01-01", grade="良",
            aqi=60.0, pm25=30.0, pm10=50.0, so2=10.0, no2=20.0, co=0.8, o3=60.0,
            loaded_at=LOADED, source_file="landing/test.csv"):
    """One landed reading; the city and station names are made up for the tests."""
    return (reading_id, city, station, obs_date, grade, aqi, pm25, pm10, so2, no2, co, o3,
            loaded_at, source_file)


def readings_df(spark, rows):
    return spark.createDataFrame(rows, READINGS_SCHEMA)
