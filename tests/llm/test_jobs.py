"""End-to-end tests that run the jobs and the pipeline on complete data directories."""

import hashlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from stackwarden.llm import definitions, jobs
from stackwarden.llm.__main__ import main
from stackwarden.workspace import materialize
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    PAGES_SCHEMA,
    edge_case_documents,
    random_text,
)
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    collect_sorted_rows,
    sample_dir,
)

TABLE_SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "pages": PAGES_SCHEMA,
    "labels": "doc_id bigint, quality int",
}


def write_corpus(data_dir, **tables) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "job, statement",
    [
        (jobs.exact_duplicate_groups, definitions.EXACT_DUPLICATE_GROUPS_SQL),
        (jobs.near_duplicate_groups, definitions.NEAR_DUPLICATE_GROUPS_SQL),
        (jobs.url_verdicts, definitions.URL_VERDICTS_SQL),
    ],
    ids=["exact", "near", "urls"],
)
def test_job_matches_sql(spark, job, statement):
    result_df = job(spark, sample_dir("sf0.01"))
    columns, rows = run_sql(statement, sample_dir("sf0.01"))
    assert result_df.columns == columns
    assert_same_rows(collect_sorted_rows(result_df), rows)


def test_all_jobs_return_no_rows_for_empty_tables(spark, tmp_path):
    data_dir = write_corpus(tmp_path)
    entry_points = [corpus_pipeline.run, *(job.run for job in jobs.JOBS.values())]
    with ThreadPoolExecutor(4) as pool:
        assert not any(
            pool.map(lambda run: run(spark, data_dir).collect(), entry_points)
        )


def test_quality_scores_predict_held_out_labels(spark):
    labels = dict(
        run_sql("SELECT doc_id, quality FROM labels", sample_dir("sf0.01"))[1]
    )
    scores = (
        jobs.quality_scores(spark, sample_dir("sf0.01")).where("held_out").collect()
    )
    is_correct = [
        row.predicted == labels[row.doc_id] for row in scores if row.doc_id in labels
    ]
    assert len(is_correct) > 50 and sum(is_correct) >= 0.97 * len(is_correct)


def test_secret_findings_report_spans_without_leaking_secrets(spark, tmp_path):
    # These are fake test credentials.
    text = f"é AKIA{'A1' * 8} token = '{'0f' * 16}'"
    [actual] = jobs.secret_findings(
        spark, write_corpus(tmp_path, documents=[(1, text)])
    ).collect()
    spans = "access:2:22,assign:23:64,hex:32:64"
    assert actual == (1, 1, 1, 1, sha256(spans), spans, 0)


def test_cli_runs_job_with_options(spark, tmp_path):
    data_dir = write_corpus(tmp_path, documents=[(1, None), (2, "é")])
    main(
        ["shard_manifest", data_dir, "--shards", "1", "--save", f"{data_dir}/manifest"]
    )
    manifest_df = spark.read.parquet(f"{data_dir}/manifest")
    assert collect_sorted_rows(
        manifest_df, "doc_id", "size", "text_crc32", "shard"
    ) == [
        (1, 8, 0, 0),
        (2, 10, 235179326, 0),
    ]


def test_each_stage_drops_expected_documents(spark, tmp_path):
    clean = {n: random_text(60, n) for n in range(200)}
    # The low-quality documents are deliberately corrupted synthetic text.
    low_quality = {
        n: random_text(60, n).upper().replace(" ", "!! ") for n in range(200, 260)
    }
    duplicates = {
        300: clean[0],
        301: f"{clean[1]} more",
        302: f"{clean[1]} more and more",
    }
    texts = clean | low_quality | duplicates
    data_dir = write_corpus(
        tmp_path,
        documents=[
            (n, text, "en", "large" if n % 10 else "small") for n, text in texts.items()
        ],
        labels=[(n, int(n in clean)) for n in range(0, 260, 2)],
    )
    docs_df, ids_by_stage = jobs.read_corpus_table(spark, data_dir), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        ids_by_stage.append({row.doc_id for row in docs_df.collect()})

    assert ids_by_stage[0] == texts.keys() - low_quality.keys()
    assert ids_by_stage[1] == ids_by_stage[0] - {0}
    assert ids_by_stage[2] == ids_by_stage[1] - {301, 302}
    assert (
        {n for n in ids_by_stage[2] if n % 10 == 0} < ids_by_stage[3] < ids_by_stage[2]
    )
    assert len(ids_by_stage[3]) == pytest.approx(0.6 * 200, abs=20)
    encoded = collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir), "doc_id", "decoded_sha256"
    )
    assert encoded == [(n, sha256(texts[n])) for n in sorted(ids_by_stage[3])]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, name, stage):
    docs_df = edge_case_documents(spark)
    result_df = stage(spark, docs_df, sample_dir("sf0.001"))
    if name == corpus_pipeline.STAGES[-1][0]:
        assert collect_sorted_rows(result_df, "doc_id") == collect_sorted_rows(
            docs_df, "doc_id"
        )
    else:
        assert result_df.dtypes == docs_df.dtypes
        assert set() < set(result_df.collect()) <= set(docs_df.collect())
