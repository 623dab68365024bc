import pytest
from pyspark.sql.functions import raise_error

from evenlend.llm.progress import PROGRESS, ProgressTracker
from evenlend.sources.sinks import Outputs


@pytest.fixture
def outputs(spark, tmp_path):
    return Outputs(spark, str(tmp_path))


def test_resumes_after_last_completed_stage(spark, outputs):
    numbers_df = outputs.store(spark.range(10), "numbers")
    interrupted = ProgressTracker(outputs, [numbers_df])
    even_df = interrupted.result("even", lambda: numbers_df.where("id % 2 = 0"))
    with pytest.raises(Exception, match="cut off"):
        interrupted.result(
            "none", lambda: even_df.where(raise_error("cut off").isNull())
        )

    resumed = ProgressTracker(outputs, [numbers_df])
    even_df = resumed.result(
        "even", lambda: pytest.fail("a finished stage was computed again")
    )
    assert sorted(row.id for row in even_df.collect()) == [0, 2, 4, 6, 8]
    assert (
        resumed.result("none", lambda: even_df.where("id < 0")).dtypes
        == numbers_df.dtypes
    )
    stages = outputs.read_document(PROGRESS)["stages"]
    assert {name: stage["n_rows"] for name, stage in stages.items()} == {
        "even": 5,
        "none": 0,
    }


def test_rejects_changed_inputs(spark, outputs):
    numbers_df = outputs.store(spark.range(3), "numbers")
    ProgressTracker(outputs, [numbers_df]).result("all", lambda: numbers_df)
    with pytest.raises(ValueError, match="other input files"):
        ProgressTracker(outputs, [outputs.store(spark.range(4), "numbers")])
