from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.corpora import COLLIDING_COLUMNS, make_df, generate_words

CLEAN_DOCS = {doc_id: " ".join(generate_words(doc_id, 120)) for doc_id in range(60)} | {
    60: " ".join(generate_words(60, 50_000))
}
# 'zog' is a synthetic toxic word.
TOXIC_DOCS = {
    doc_id: " ".join(generate_words(doc_id, 120)) + " zog" for doc_id in range(100, 120)
}
EXACT_DUPLICATES = {200: CLEAN_DOCS[1].upper(), 201: None, 202: ""}
NEAR_DUPLICATES = {300: CLEAN_DOCS[2] + " more", 301: "less " + CLEAN_DOCS[2]}


def write_pipeline_inputs(spark, folder, rows, labels):
    columns = {
        "doc_id": pa.int64(),
        **dict.fromkeys(["text", "lang", "source"], pa.string()),
        "n_chars": pa.int64(),
    }
    make_df(spark, rows, **columns).write.parquet(f"{folder}/documents.parquet")
    make_df(spark, labels, doc_id=pa.int64(), toxic=pa.int32()).write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


@pytest.fixture
def stage_inputs(monkeypatch):
    """Capture each pipeline stage's input DataFrame, keyed by stage name."""
    captured = {}

    def wrap_stage(name, stage):
        return name, lambda spark, docs, folder: stage(
            spark, captured.setdefault(name, docs), folder
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [wrap_stage(*entry) for entry in corpus_pipeline.STAGES],
    )
    return captured


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, stage_inputs):
    rows = [
        (n, text, None, ["a", "b", None][n % 3], None)
        for n, text in (
            CLEAN_DOCS | TOXIC_DOCS | EXACT_DUPLICATES | NEAR_DUPLICATES
        ).items()
    ]
    labels = [(doc_id, 0) for doc_id in range(50)] + [
        (doc_id, 1) for doc_id in range(100, 115)
    ]
    folder = write_pipeline_inputs(
        spark, tmp_path, [*rows, rows[5], (None, "no id", "en", "a", 5)], labels
    )
    pieces = corpus_pipeline.run(spark, folder).collect()

    _, non_toxic, exact_deduped, near_deduped, mixed = (
        docs.collect() for docs in stage_inputs.values()
    )
    input_rows = {row + ("clash",) * len(COLLIDING_COLUMNS) for row in rows}
    assert all(
        set(map(tuple, docs)) <= input_rows
        for docs in (non_toxic, exact_deduped, near_deduped, mixed)
    )
    assert sorted(row.doc_id for row in non_toxic) == sorted(
        CLEAN_DOCS | EXACT_DUPLICATES | NEAR_DUPLICATES
    )
    assert {row.doc_id for row in set(non_toxic) - set(exact_deduped)} == {1, 201}
    assert {row.doc_id for row in set(exact_deduped) - set(near_deduped)} == set(
        NEAR_DUPLICATES
    )
    copy_counts = Counter(row.doc_id for row in mixed)
    assert (
        set(mixed) < set(near_deduped)
        and set(copy_counts.values()) == {1, 2}
        and 202 not in copy_counts
    )
    assert Counter(piece.doc_id for piece in pieces if piece.piece == 0) == copy_counts
    assert len({(piece.sequence_id, piece.offset) for piece in pieces}) == len(pieces)


def test_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_pipeline_inputs(spark, tmp_path, [], [])
        ).collect()
        == []
    )
