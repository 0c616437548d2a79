import base64
import hashlib
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tabweave.execution import materialize
from tabweave.llm import jobs, jobs_sql
from tabweave.llm.chat_template import parse_turns
from tabweave.sources.tables import read_table, create_small_table
from tests.llm.corpora import EDGE_CASE_TEXTS, add_conflicting_columns, split_words
from tests.support import (
    assert_same_table,
    collect_as_dict,
    run_sql,
    disable_partition_coalescing,
)
from tests.test_executor_loss import losing_executor_state


@pytest.mark.parametrize(
    "job, query",
    [
        (jobs.exact_dedup, jobs_sql.EXACT_DUPLICATES_SQL),
        (jobs.near_dedup, jobs_sql.NEAR_DUPLICATES_SQL),
    ],
    ids=["exact", "near"],
)
def test_job_matches_reference_sql(spark, data_dir, job, query):
    assert_same_table(job(spark, data_dir).toArrow(), run_sql(data_dir, query))


@pytest.mark.parametrize(
    "job",
    [jobs.passage_dedup, jobs.source_mix, jobs.archive_pages],
    ids=lambda job: job.__name__,
)
def test_job_recovers_from_executor_state_loss(spark, tiny_data_dir, job):
    with disable_partition_coalescing(spark), losing_executor_state(spark) as losses:
        result = job(spark, tiny_data_dir).collect()
    assert losses and sorted(result) == sorted(job(spark, tiny_data_dir).collect())


def test_quality_scores_are_accurate_without_holdout_leakage(spark, data_dir, tmp_path):
    docs_df = read_table(spark, data_dir, "documents")
    labels_df = read_table(spark, data_dir, "labels")
    flipped_label = F.expr("IF(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality)")
    labels_df.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    scores, scores_after_flip = (
        sorted(jobs.quality_scores(spark, input_dir).collect())
        for input_dir in (data_dir, str(tmp_path))
    )
    assert scores == scores_after_flip
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scores
    )
    true_labels = collect_as_dict(labels_df, "doc_id", "quality")
    confusion_matrix = Counter(
        (true_labels[row.doc_id], row.predicted)
        for row in scores
        if row.held_out and row.doc_id in true_labels
    )
    assert (
        confusion_matrix[1, 0] <= 0.02 * confusion_matrix[1, 1]
        and confusion_matrix[0, 1] <= 0.2 * confusion_matrix[0, 0]
    )


def test_jobs_report_token_and_word_counts_for_every_document(
    spark, tiny_data_dir, library_encoding
):
    texts = collect_as_dict(
        read_table(spark, tiny_data_dir, "documents"), "doc_id", "text"
    )
    token_counts = {
        doc_id: len(library_encoding.encode_ordinary(text))
        for doc_id, text in texts.items()
    }
    assert (
        collect_as_dict(
            jobs.token_round_trip(spark, tiny_data_dir), "doc_id", "n_tokens"
        )
        == token_counts
    )
    word_counts = {doc_id: len(split_words(text)) for doc_id, text in texts.items()}
    for job, column in (
        (jobs.quality_rules, "n_words"),
        (jobs.passage_dedup, "n_words"),
        (jobs.source_mix, "size"),
    ):
        assert (
            collect_as_dict(job(spark, tiny_data_dir), "doc_id", column) == word_counts
        )


def test_every_page_is_archived_and_extracted(spark, tiny_data_dir):
    pages = {
        row.page_id: row.html.encode()
        for row in read_table(spark, tiny_data_dir, "pages").collect()
    }
    assert sorted(jobs.archive_pages(spark, tiny_data_dir).collect()) == [
        (
            page_id,
            len(page),
            base64.b32encode(hashlib.sha1(page).digest()).decode(),
            "response",
            None,
            True,
        )
        for page_id, page in sorted(pages.items())
    ]
    articles = jobs.html_main_text(spark, tiny_data_dir).collect()
    assert len(articles) == len(pages) and all(
        row.n_chars == len(row.text) > 0 for row in articles
    )


def test_every_conversation_is_formatted(spark, tiny_data_dir):
    transcripts = sorted(jobs.chat_transcripts(spark, tiny_data_dir).collect())
    turns = sorted(read_table(spark, tiny_data_dir, "conversations").collect())
    assert [turn for row in transcripts for turn in parse_turns(row.formatted)] == [
        row[2:] for row in turns
    ]


def test_each_pipeline_stage_produces_expected_output(
    spark, data_dir, library_encoding
):
    high_quality_ids_df = (
        read_table(spark, data_dir, "labels").filter("quality = 1").select("doc_id")
    )
    sample_df = (
        read_table(spark, data_dir, "documents")
        .join(high_quality_ids_df, "doc_id")
        .orderBy("doc_id")
        .limit(100)
    )
    vocabulary = [word for row in sample_df.collect() for word in split_words(row.text)]
    rng = random.Random(0)
    clean_texts = [" ".join(rng.choices(vocabulary, k=200)) for _ in range(30)]
    # Synthetic cases: a corrupted text, a duplicate that differs only in whitespace, and a near-duplicate.
    injected_texts = {
        100: clean_texts[0].replace(" ", "### "),
        101: clean_texts[1].replace(" ", "", 1),
        102: clean_texts[2] + " more",
    }
    rows = [
        *enumerate(clean_texts),
        *injected_texts.items(),
        *enumerate(EDGE_CASE_TEXTS, 200),
        (3, clean_texts[3]),
        (None, clean_texts[4]),
    ]
    rows = [(doc_id, text, rng.choice(["a", "b", None]), None) for doc_id, text in rows]
    docs_df = create_small_table(
        spark, rows, "doc_id bigint, text string, source string, n_chars bigint"
    )
    outputs = [
        add_conflicting_columns(
            docs_df, "score", "digest", "component", "size", "token_ids"
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], data_dir)))

    assert all(output.dtypes == outputs[0].dtypes for output in outputs[:-1])
    id_counts = [
        Counter(row.doc_id for row in output.filter("doc_id < 200").collect())
        for output in outputs[:4]
    ]
    assert [
        sorted(before - after) for before, after in zip(id_counts, id_counts[1:])
    ] == [[100], [3, 101], [102]]
    deduped_rows = outputs[3].filter("doc_id IS NOT NULL").collect()
    mixed_rows = outputs[4].collect()
    assert sum(len(split_words(row.text)) for row in mixed_rows) == pytest.approx(
        sum(len(split_words(row.text)) for row in deduped_rows), abs=2
    )
    assert max(Counter(row.doc_id for row in mixed_rows).values()) > 1 and all(
        row.n_chars == len(row.text) for row in mixed_rows
    )
    decoded = [
        (row.doc_id, library_encoding.decode(row.token_ids))
        for row in outputs[5].collect()
    ]
    assert sorted(decoded) == sorted((row.doc_id, row.text) for row in mixed_rows)


def test_pipeline_handles_empty_tables(spark, tiny_data_dir, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, tiny_data_dir, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).count() == 0
