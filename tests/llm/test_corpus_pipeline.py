import numpy as np
import pytest

import corpus_pipeline
from evenlend.llm.tables import SCHEMAS
from evenlend.sources.tables import to_ddl
from tests.llm import test_toxicity
from tests.llm.support import prose, sorted_rows, table
from tests.llm.test_decontamination import BENCHMARK_ITEMS, QUESTION


def make_document_row(doc_id, text):
    return doc_id, text, "en", "ada", None if text is None else len(text)


CLEAN_ROWS = [
    make_document_row(*pair) for pair in enumerate(test_toxicity.NON_TOXIC_TEXTS)
]
CLEAN_ROWS += [(None, prose(304, 40), None, None, None)]
REJECTED_ROWS_BY_STAGE = {
    "toxicity": [
        make_document_row(*pair)
        for pair in enumerate(test_toxicity.TOXIC_WORD_TEXTS, 400)
    ],
    "near_duplicates": [
        CLEAN_ROWS[0],
        make_document_row(500, CLEAN_ROWS[1][1]),
        make_document_row(501, f"{CLEAN_ROWS[2][1]} more"),
        make_document_row(None, CLEAN_ROWS[3][1]),
    ],
    "decontamination": [
        make_document_row(doc_id, f"{prose(600 + (doc_id or 0), 40)} {QUESTION}")
        for doc_id in (8, None)
    ],
    "secret_scan": [],
}


def create_corpus_df(spark, table_name, rows):
    return table(spark, rows, to_ddl(SCHEMAS[table_name]))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    tables = {
        "documents": sum(REJECTED_ROWS_BY_STAGE.values(), CLEAN_ROWS),
        "labels": [
            (doc_id, 1, int(doc_id >= 400))
            for doc_id in (*range(150), *range(400, 430))
        ],
        "benchmark": BENCHMARK_ITEMS,
    }
    path = tmp_path_factory.mktemp("corpus")
    for table_name, rows in tables.items():
        create_corpus_df(spark, table_name, rows).write.parquet(
            f"{path}/{table_name}.parquet"
        )
    return str(path)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_only_affects_targeted_rows(spark, folder, name, stage):
    result_df = stage(
        spark,
        create_corpus_df(spark, "documents", REJECTED_ROWS_BY_STAGE[name] + CLEAN_ROWS),
        folder,
    )
    redacted_rows = (
        {304: make_document_row(304, "token = [REDACTED]")}
        if name == "secret_scan"
        else {}
    )
    assert result_df.dtypes == list(SCHEMAS["documents"].items())
    assert sorted_rows(result_df.collect()) == sorted_rows(
        redacted_rows.get(row[0], row) for row in CLEAN_ROWS
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, folder, name, stage):
    assert (
        stage(spark, create_corpus_df(spark, "documents", []), folder).collect() == []
    )
