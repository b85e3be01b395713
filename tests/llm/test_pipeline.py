"""End-to-end tests for the corpus pipeline and the reports of the built-in jobs."""

from collections import Counter

import pytest

import corpus_pipeline
from cubemill.llm import jobs
from cubemill.sources.tables import read_table
from cubemill.workspace import materialize
from tests.llm.made_up import documents, replace_words, make_edge_case_rows, make_text

JOBS = [
    jobs.line_dedup,
    jobs.benchmark_contamination,
    jobs.quality_verdicts,
    jobs.token_files,
    jobs.curriculum_mix,
    jobs.token_counts,
    jobs.substring_dedup,
    jobs.simhash_near_duplicates,
    jobs.shuffled_shards,
]
BENCHMARK_ITEM = make_text("item", 30)


def write_corpus(spark, data_dir, rows):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = spark.createDataFrame(
        [(0, BENCHMARK_ITEM)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_every_stage_takes_effect(spark, tmp_path):
    clean = [(i, make_text(i, 2500), "en", "cde"[i % 3]) for i in range(12)]
    low_quality = [
        (100, make_text("junk", 90).replace(" ", "### ")),
        (101, "buy now " * 50),
    ]
    duplicates = [(200, clean[0][1]), (201, replace_words(clean[1][1], 0))]
    contaminated = [(300, f"{make_text('host', 80)} {BENCHMARK_ITEM}")]
    data_dir = write_corpus(
        spark,
        tmp_path,
        [*clean, *low_quality, *duplicates, *contaminated, *make_edge_case_rows()],
    )

    docs_df = read_table(spark, data_dir, "documents")
    expected_dtypes = docs_df.dtypes
    id_counts = [Counter(row.doc_id for row in docs_df.collect())]
    for stage_name, apply_stage in corpus_pipeline.STAGES[:-1]:
        stage_df = apply_stage(spark, docs_df, data_dir)
        ordered_ids = [row.doc_id for row in stage_df.collect()]
        docs_df = materialize(stage_df, stage_name)
        id_counts.append(Counter(ordered_ids))
        assert docs_df.dtypes == expected_dtypes

    removed_ids = [
        set(before - after) for before, after in zip(id_counts[:3], id_counts[1:])
    ]
    assert removed_ids == [
        {100, 101, 9000, 9001, 9002, 9004, -7, None},
        {200, 201, 9005},
        {300},
    ]
    assert id_counts[4].keys() <= id_counts[3].keys() and id_counts[4][9005] == 3
    written_rows = (
        corpus_pipeline.run(spark, data_dir, f"{data_dir}/tokens")
        .orderBy("start")
        .collect()
    )
    assert [row.doc_id for row in written_rows] == ordered_ids


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).count() == 0


@pytest.fixture(scope="module")
def reports(spark, sample_dir, run_ahead):
    def run_job(job):
        return job(spark, sample_dir).collect()

    return run_ahead(test_a_job_reports_every_document, run_job)


@pytest.mark.parametrize("job", JOBS)
def test_a_job_reports_every_document(spark, sample_dir, request, reports, job):
    expected = read_table(spark, sample_dir, "documents").select("doc_id").collect()
    actual = reports[request.node.nodeid].result()
    assert sorted(row.doc_id for row in actual) == sorted(
        row.doc_id for row in expected
    )


def test_curriculum_mix_samples_sources_by_tier_weight(spark, sample_dir):
    sources_df = read_table(spark, sample_dir, "documents").select("doc_id", "source")
    mix_pdf = (
        jobs.curriculum_mix(spark, sample_dir).join(sources_df, "doc_id").toPandas()
    )
    assert (mix_pdf["taken"] <= 3 * mix_pdf["size"]).all()
    size_per_weight = mix_pdf["size"].sum() / sum(
        i % 3 + 1 for i in range(mix_pdf["source"].nunique())
    )
    for i, (_, group) in enumerate(mix_pdf.groupby("source")):
        assert group["target"].tolist() == pytest.approx(
            [size_per_weight * (i % 3 + 1)] * len(group)
        )
        assert (
            abs(group["taken"].sum() - group["target"].max()) <= group["size"].max() / 2
        )
