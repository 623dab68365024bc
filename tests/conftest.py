import os

import pyarrow as pa
import pytest
from evenlend.runtime import build_session
from tests.support import append_table_file, run_sql, write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession that retries a failed task once, to mimic a cluster."""
    conf = {
        "spark.sql.shuffle.partitions": 8,
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


def get_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def tiny_dir():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tiny_dir, tmp_path_factory):
    """Write a copy of the tiny tables with injected nulls, NaNs, duplicates, skewed keys and edge-case strings."""
    output_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(tiny_dir, output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def study_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("study")


@pytest.fixture
def recompute(tmp_path):
    """Return a function that runs an audit or comparison SQL query against a table of scores."""

    def run_query(sql, scores):
        scores_dir = tmp_path / f"scores-{len(list(tmp_path.iterdir()))}"
        append_table_file(
            pa.Table.from_pandas(scores, preserve_index=False),
            scores_dir,
            "holdout_scores",
        )
        return run_sql(str(scores_dir), sql).to_pandas()

    return run_query
