"""Shared fixtures for the Spark session and test data directories."""

import pytest

from tests import odd_tables
from tests.support import append_parquet_file, get_data_dir
from tillstream.schemas import INPUT_TABLES
from tillstream.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.maxMetadataStringLength": "1000",
        # A large, fractional-hour UTC offset exposes any dependence on local time.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session(4, spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def given_data():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_data(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    odd_tables.write_input_tables(data_dir, seed=1)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in INPUT_TABLES:
        append_parquet_file(data_dir, name, [])
    return str(data_dir)


@pytest.fixture(params=["given_data", "odd_data"])
def any_data(request):
    return request.getfixturevalue(request.param)
