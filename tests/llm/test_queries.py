"""Test every job and pipeline stage on the sample corpus, edge-case rows and empty tables. All PII is synthetic."""

import re
import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from fleetlens.llm import definitions, queries
from fleetlens.llm.__main__ import main
from fleetlens.storage import materialize
from tests.compare import assert_same_rows
from tests.llm.texts import EDGE_CASE_TEXTS, random_prose
from tests.plans import get_physical_plan

NATIVE_JOBS = [
    queries.url_verdicts,
    queries.quality_verdicts,
    queries.pseudonymized_texts,
]
COLUMNS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "embeddings": {"vec_id": "int64", "embedding": pa.list_(pa.float32())},
    "conversations": {
        "conv_id": "int64",
        "turn": "int64",
        "role": "string",
        "text": "string",
    },
}
# Column names that the operators also use internally.
CONFLICTING_COLUMNS = "Quality entities held_out score row copy digest host place rule kind lot ids length document a.b".split()


def write_corpus(
    data_dir: Path, extra_columns: list[str] = (), **tables: list[tuple]
) -> str:
    for name, types in COLUMNS.items():
        rows = [
            dict(zip(types, row)) | dict.fromkeys(extra_columns, "extra")
            for row in tables.get(name, [])
        ]
        schema = pa.schema((types | dict.fromkeys(extra_columns, "string")).items())
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory) -> str:
    texts = [
        *EDGE_CASE_TEXTS,
        random_prose(1, 60_000),
        f"{random_prose(2, 60)} Ask x@y.example.",
        random_prose(3, 60),
    ]
    documents = [
        (doc_id - 3, text, [None, "en", "fr"][doc_id % 3])
        for doc_id, text in enumerate(texts)
    ]
    pages = [
        (doc_id, text and f"http://{text[:50]}/", text) for doc_id, text, _ in documents
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        CONFLICTING_COLUMNS,
        documents=[
            *documents,
            *documents[-2:],
            (None, random_prose(4, 60)),
            (None, None),
        ],
        pages=[*pages, *pages[-2:], (None, "://"), (None, None)],
        benchmark=[
            (None, random_prose(3, 20)),
            (1, None),
            (1, ""),
            (2, random_prose(5, 20)),
            (2, random_prose(5, 20)),
        ],
    )


@pytest.mark.parametrize("job", queries.DOCUMENT_JOBS)
def test_jobs_return_all_edge_case_rows_with_scalable_plans(
    spark, odd_dir, written_plans, job
):
    result_df = job(spark, odd_dir)
    actual_ids = [
        row[0] for row in result_df.collect() if row.asDict().get("piece", 0) == 0
    ]
    input_ids = pq.read_table(f"{odd_dir}/documents.parquet")["doc_id"].to_pylist()
    expected_ids = (
        set(input_ids) - {None} if job is queries.near_duplicate_classes else input_ids
    )
    assert sorted(actual_ids, key=str) == sorted(expected_ids, key=str)
    forbidden = (
        "CartesianProduct|NestedLoopJoin|BatchEvalPython"
        + "|Python|Arrow|Pandas" * (job in NATIVE_JOBS)
    )
    assert not any(
        re.search(forbidden, plan)
        for plan in [get_physical_plan(result_df), *written_plans]
    )


@pytest.mark.parametrize("job", [*queries.JOBS, corpus_pipeline.run])
def test_empty_tables_return_no_rows(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []


def test_cli_writes_token_store_and_result_table(spark, tmp_path, out):
    main(["stored_token_ids", write_corpus(tmp_path, documents=[(5, None)]), out])
    assert spark.read.parquet(f"{out}/table").collect() == [
        (5, 0, 1, zlib.crc32(bytes([2, 0, 0, 0])))
    ]
    assert spark.read.orc(f"{out}/tokens").first().ids == [2]


def test_models_return_unknown_without_training_documents(spark, tmp_path):
    data_dir = write_corpus(tmp_path, documents=[(None, "Some words", "en")])
    assert queries.language_model_scores(spark, data_dir).first()[1:6] == (
        True,
        3,
        0,
        0,
        0.0,
    )
    assert queries.predicted_languages(spark, data_dir).first()[1:4] == (
        True,
        "und",
        0.0,
    )


@pytest.mark.parametrize(
    ("job", "query"),
    [
        (queries.url_verdicts, definitions.URL_RULES_SQL),
        (queries.language_model_scores, definitions.UNIGRAM_SCORES_SQL),
        (queries.quality_verdicts, definitions.TEXT_STATS_SQL),
    ],
    ids=["url rules", "unigram scores", "text figures"],
)
def test_sql_expressible_columns_match_reference_query(spark, sample_dir, job, query):
    connection = duckdb.connect()
    for name in COLUMNS:
        connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
    expected = connection.sql(query)
    assert_same_rows(
        job(spark, sample_dir).select(expected.columns).collect(), expected.fetchall()
    )


def test_predictions_match_sample_labels(spark, sample_dir):
    labels_df, documents_df = (
        queries.read_table(spark, sample_dir, name) for name in ("labels", "documents")
    )
    quality_df = (
        queries.quality_verdicts(spark, sample_dir)
        .where("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    assert quality_df.selectExpr("avg(int(int(kept) = quality))").first()[0] > 0.98
    predictions_df = (
        queries.predicted_languages(spark, sample_dir)
        .where("held_out")
        .join(documents_df, "doc_id")
    )
    assert predictions_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98


def test_each_stage_handles_edge_cases_and_preserves_schema(spark, odd_dir):
    input_df = queries.read_table(spark, odd_dir, "documents")
    results = {
        name: stage(spark, input_df, odd_dir)
        for name, stage in corpus_pipeline.STAGES[:-1]
    }
    assert all(result_df.dtypes == input_df.dtypes for result_df in results.values())
    counts = {name: len(result_df.collect()) for name, result_df in results.items()}
    assert counts == {
        "quality_rules": 6,
        "near_duplicates": 9,
        "decontamination": 13,
        "personal_data": 15,
    }


def test_packing_and_full_pipeline_handle_edge_cases(spark, odd_dir):
    input_df = queries.read_table(spark, odd_dir, "documents")
    assert (
        corpus_pipeline.pack(spark, input_df, odd_dir).where("piece = 0").count()
        == input_df.count()
    )
    assert sorted(
        corpus_pipeline.run(spark, odd_dir)
        .where("piece = 0")
        .select("doc_id")
        .collect()
    ) == [(5,), (6,)]


def test_each_stage_applies_its_filters_and_transformations(spark, tmp_path, plain_ids):
    texts = {
        1: random_prose(1, 3000),
        2: f"Home | News | Contact\n{random_prose(2, 100)}",
        3: random_prose(3, 100).replace(" ", "### "),
        4: f"{random_prose(2, 100)} One more word.",
        5: f"{random_prose(5, 100)}\n{random_prose(9, 30)}",
        6: f"{random_prose(6, 100)} Write to someone@mail.example.",
    }
    documents = [
        (doc_id, text, "en", "web", len(text)) for doc_id, text in texts.items()
    ]
    data_dir = write_corpus(
        tmp_path, documents=documents, benchmark=[(1, random_prose(9, 30))]
    )
    docs_df, outputs = queries.read_table(spark, data_dir, "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        outputs.append(
            {
                row.doc_id: row.text
                for row in docs_df.where("n_chars = length(text)").collect()
            }
        )
    assert [sorted(ids) for ids in outputs] == [
        [1, 2, 4, 5, 6],
        [1, 2, 5, 6],
        [1, 2, 6],
        [1, 2, 6],
    ]
    assert (outputs[-1][1], outputs[-1][2]) == (
        texts[1],
        random_prose(2, 100),
    ) and "someone" not in outputs[-1][6]

    lengths_df = corpus_pipeline.run(spark, data_dir).groupBy("doc_id").sum("length")
    assert dict(lengths_df.collect()) == {
        doc_id: len(plain_ids(text)) + 1 for doc_id, text in outputs[-1].items()
    }
