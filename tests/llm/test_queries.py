"""Test the operators on the sample tables with production settings."""

import runpy
import sys
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from repocensus.llm import queries
from tests.helpers import assert_same_rows, read_rows, sample_folder, run_concurrently

SQL_QUERY_NAMES = sorted(queries.get_reference_queries())


@pytest.fixture(scope="module")
def folder():
    return sample_folder("sf0.01")


@pytest.fixture(scope="module")
def results(spark, folder):
    names = [
        *SQL_QUERY_NAMES,
        "document_languages",
        "toxicity_scores",
        "page_texts",
        "packed_sequences",
        "chat_examples",
    ]
    return run_concurrently(
        lambda name: getattr(queries, name)(spark, folder).toArrow(), names
    )


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_sql_reference(results, folder, name):
    with duckdb.connect() as connection:
        connection.register("documents", pq.read_table(f"{folder}/documents.parquet"))
        assert_same_rows(
            results[name].result(),
            pa.table(connection.sql(queries.get_reference_queries()[name])),
        )


def test_language_accuracy_on_held_out_set(results, folder):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(folder, "documents")}
    rows = results["document_languages"].result().to_pylist()
    assert {row["doc_id"]: row["held_out"] for row in rows} == {
        n: zlib.crc32(b"%d" % n) % 4 == 2 for n in labels
    }
    assert (
        np.mean(
            [
                row["lang_pred"] == labels[row["doc_id"]]
                for row in rows
                if row["held_out"]
            ]
        )
        > 0.95
    )


def test_toxicity_f1_on_held_out_set(results, folder):
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(folder, "labels")}
    rows = results["toxicity_scores"].result().to_pylist()
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    pairs = [
        (row["predicted"], labels[row["doc_id"]])
        for row in rows
        if row["held_out"] and row["doc_id"] in labels
    ]
    assert 2 * pairs.count((1, 1)) / sum(map(sum, pairs)) > 0.8


def test_held_out_labels_do_not_leak_into_scores(spark, results, folder, tmp_path):
    labels = read_rows(folder, "labels")
    flipped = [
        row | {"toxic": row["toxic"] ^ (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0)}
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{folder}/documents.parquet")
    assert_same_rows(
        queries.toxicity_scores(spark, str(tmp_path)),
        results["toxicity_scores"].result(),
    )


def test_extracts_article_without_footer_from_every_page(results, folder):
    rows = results["page_texts"].result().to_pylist()
    assert sorted(row["page_id"] for row in rows) == sorted(
        row["page_id"] for row in read_rows(folder, "pages")
    )
    assert all(
        row["path"].endswith("article") and "©" not in row["text"] for row in rows
    )


def test_sequences_are_packed_near_capacity(results):
    pieces = results["packed_sequences"].result()
    token_counts = np.bincount(
        pieces["sequence_id"].to_numpy(), pieces["length"].to_numpy()
    )
    assert (
        token_counts.max() == queries.SEQUENCE_TOKENS
        and token_counts.mean() > 0.995 * queries.SEQUENCE_TOKENS
    )


def test_builds_one_chat_example_per_speaker(results, folder):
    speakers = {
        (row["conv_id"], row["role"])
        for row in read_rows(folder, "conversations")
        if row["role"] != "system"
    }
    examples = results["chat_examples"].result()
    assert_same_rows(examples.select(["conv_id", "assistant"]), speakers)
    assert all(
        0 < row["n_trained_tokens"] < row["n_tokens"] for row in examples.to_pylist()
    )


def test_cli_saves_result_as_parquet(spark, results, folder, tmp_path, monkeypatch):
    monkeypatch.setattr(
        sys, "argv", ["repocensus.llm", "page_texts", folder, "--save", str(tmp_path)]
    )
    runpy.run_module("repocensus.llm", run_name="__main__")
    assert_same_rows(
        pq.read_table(tmp_path / "page_texts.parquet"), results["page_texts"].result()
    )
