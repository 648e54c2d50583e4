import pytest

import corpus_pipeline
from martwright.llm import queries
from martwright.llm.__main__ import main
from martwright.llm.corpus import read_corpus
from martwright.sources.scratch import materialize_to_parquet
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    read_sample_rows,
    random_sentence,
    write_corpus,
)
from tests.llm.test_near_duplicates import brute_force_near_duplicates
from tests.support import get_physical_plan, collect_sorted


def test_each_stage_processes_previous_stage_output(spark, data_root):
    corpus_dir = str(data_root / "sf0.01")
    docs = read_corpus(spark, corpus_dir)
    input_dtypes, stage_outputs = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize_to_parquet(stage(spark, docs, corpus_dir))
        stage_outputs.append(collect_sorted(docs, "doc_id", "text", "source"))
    filtered, deduplicated, decontaminated, mixed, sharded = stage_outputs

    filtered_ids = {row[0] for row in filtered}
    labels = read_sample_rows(data_root, "sf0.01", "labels", ("doc_id", "quality"))
    assert sum(
        (doc_id in filtered_ids) == quality for doc_id, quality in labels
    ) > 0.98 * len(labels)
    assert [row[0] for row in deduplicated] == sorted(
        {row[2] for row in brute_force_near_duplicates(filtered)}
    )
    items = [
        text
        for (text,) in read_sample_rows(data_root, "sf0.01", "benchmark", ("text",))
    ]
    assert (
        decontaminated
        == [row for row in deduplicated if not any(item in row[1] for item in items)]
        != deduplicated
    )
    assert set(mixed) < set(decontaminated) and len(set(mixed)) < len(mixed)
    assert sharded == mixed
    assert sorted(
        slot * 16 + shard for shard, slot in collect_sorted(docs, "shard", "slot")
    ) == list(range(len(mixed)))


@pytest.mark.parametrize(
    ("rows", "expected"), [([], set()), (EDGE_CASE_ROWS, {903, 905, 906, 907, 908})]
)
def test_pipeline_handles_edge_case_and_empty_corpora(spark, tmp_path, rows, expected):
    corpus_dir = write_corpus(
        tmp_path, rows, benchmark=[(1, random_sentence("nameless", 40))]
    )
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, corpus_dir).collect()
    } == expected


@pytest.mark.parametrize(
    "job",
    [
        queries.curriculum_mix,
        queries.secret_spans,
        queries.shuffled_shards,
        queries.pseudonymised_texts,
    ],
)
def test_native_jobs_avoid_python_udfs_and_cross_joins(spark, data_root, capsys, job):
    plan = get_physical_plan(job(spark, str(data_root / "sf0.001")), capsys)
    assert not any(
        node in plan
        for node in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )


def test_cli_writes_job_output(spark, tmp_path):
    main(
        [
            "fingerprints",
            write_corpus(tmp_path, EDGE_CASE_ROWS),
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == len(EDGE_CASE_ROWS)
