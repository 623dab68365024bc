from pathlib import Path
from unittest.mock import Mock

import pytest

from evenlend import cli
from evenlend.runtime import (
    collect_bounded,
    run_concurrently,
    fetch_bounded,
    materialize,
    get_checkpoint_dir,
    spread,
)
from evenlend.sources.tables import read_table


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(10))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert materialized_df.count() == 10


def test_cluster_requires_configured_checkpoint_dir():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


@pytest.mark.parametrize("gather", [collect_bounded, fetch_bounded])
def test_exceeding_row_limit_raises_instead_of_truncating(spark, gather):
    assert len(gather(spark.range(3), 3, "numbers")) == 3
    with pytest.raises(ValueError, match="at most 3 numbers"):
        gather(spark.range(4), 3, "numbers")


def test_spread_repartitions_only_underpartitioned_input(spark, tiny_dir):
    parallelism = spark.sparkContext.defaultParallelism
    balanced_df = spark.range(1_000, numPartitions=parallelism)
    assert spread(balanced_df) is balanced_df
    assert (
        2 * spread(read_table(spark, tiny_dir, "card_accounts")).rdd.getNumPartitions()
        >= parallelism
    )


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(5).count, spark.range(2).count) == [5, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(5).count, lambda: 1 / 0)


def test_every_job_is_listed_in_cli_help_and_readme():
    help_text = cli.build_parser().format_help()
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [
        name
        for name in cli.discover_jobs()
        if name not in help_text or f"`{name}`" not in readme
    ] == []
