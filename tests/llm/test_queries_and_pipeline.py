"""Tests for the queries on the sample tables and the pipeline on synthetic documents."""

import hashlib
import zlib
from random import Random

import pytest

import corpus_pipeline
from flowlens.llm import queries
from tests.llm.support import generate_text, add_conflicting_columns
from tests.support import create_df, collect_rows

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, toxic int",
    "benchmark": "item_id long, text string",
}


def write_data_folder(spark, data_dir, **tables):
    for name, schema in SCHEMAS.items():
        df = create_df(spark, schema, tables.get(name, []))
        df_with_conflicts = add_conflicting_columns(
            df, ["toxicity", "leaks", "secrets", "fingerprint", "label"]
        )
        df_with_conflicts.coalesce(2).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def document(doc_id, text):
    return (
        doc_id,
        text,
        None,
        [None, "web", "web"][doc_id % 3],
        text and len(text) or None,
    )


def test_toxicity_accuracy_on_held_out_documents(spark, sample_dir):
    labels = dict(
        queries.read_table(spark, sample_dir, "labels")["doc_id", "toxic"].collect()
    )
    rows = queries.document_toxicity(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    eval_pairs = [
        (labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    error_count = sum(label != predicted for label, predicted in eval_pairs)
    assert error_count < sum(
        label for label, _ in eval_pairs
    ) and error_count <= 0.08 * len(eval_pairs)


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    labels = dict(
        queries.read_table(spark, sample_dir, "documents")["doc_id", "lang"].collect()
    )
    rows = queries.document_languages(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert len(rows) == len(labels) and sum(is_correct) >= 0.98 * len(is_correct)


def test_digest_columns(spark, tmp_path):
    # The credential is fake.
    text = "é token=" + "a" * 32
    data_dir = write_data_folder(
        spark, tmp_path, documents=[document(1, text), document(2, None)]
    )
    spans = "assign:2:40,hex:8:40"
    secret_row, null_text_row = sorted(
        collect_rows(queries.document_secrets(spark, data_dir))
    )
    assert secret_row[:5] == (1, 1, 0, 1, hashlib.sha256(spans.encode()).hexdigest())
    assert secret_row[5].startswith(spans)
    assert null_text_row == (2, 0, 0, 0, hashlib.sha256().hexdigest(), "", 0)
    counts = sorted(
        collect_rows(queries.document_token_counts(spark, data_dir, limit=0))
    )
    assert [(row[1], row[3]) for row in counts] == [(41, True), (0, False)]
    assert max(collect_rows(queries.near_duplicate_components(spark, data_dir))) == (
        2,
        "0" * 16,
        2,
    )


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    rng = Random(0)
    benchmark_text, texts = generate_text(rng, 30), {
        doc_id: generate_text(rng, 120) for doc_id in range(300)
    }
    # The insults and the credential are synthetic test data.
    toxic_ids = set(range(0, 300, 6))
    texts |= {doc_id: f"{texts[doc_id]} you grubz idiot" for doc_id in toxic_ids}
    texts |= {
        301: texts[1],
        302: texts[1].upper() + "\n",
        303: f"{generate_text(rng, 50)} {benchmark_text}",
    }
    texts |= {304: "log in with password=hunter2hunter2 today", 305: None, 306: ""}
    data_dir = write_data_folder(
        spark,
        tmp_path,
        documents=[document(*entry) for entry in texts.items()],
        labels=[(doc_id, int(doc_id in toxic_ids)) for doc_id in range(200)],
        benchmark=[(1, benchmark_text)],
    )
    mixed = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out")).collect()

    input_rows = queries.read_table(spark, data_dir, "documents").collect()
    expected = {row.doc_id: row for row in input_rows}
    removed_ids_by_stage = {
        "toxicity": toxic_ids,
        "near_duplicates": {301, 302, 306},
        "decontamination": {303},
    }
    for stage, _ in corpus_pipeline.STAGES[:-1]:
        expected = {
            doc_id: row
            for doc_id, row in expected.items()
            if doc_id not in removed_ids_by_stage.get(stage, ())
        }
        if stage == "secrets":
            expected[304] = (
                document(304, "log in with [REDACTED] today") + expected[304][5:]
            )
        stage_rows = spark.read.parquet(str(tmp_path / "out" / stage)).collect()
        assert sorted(stage_rows) == sorted(expected.values())
    assert all(row[: len(stage_rows[0])] == expected[row.doc_id] for row in mixed)
    assert len(mixed) == pytest.approx(len(expected), rel=0.2)


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_folder(spark, tmp_path)).isEmpty()
