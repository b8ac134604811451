import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from repocensus.llm import arrays
from repocensus.llm.block_max import BlockMaxIndex
from repocensus.llm.terms import STEM_LENGTHS
from repocensus.llm.toxicity import ANY_WORD_WEIGHT, score_toxicity
from tests.helpers import assert_same_rows
from tests.llm.corpora import documents, make_df, generate_words

# Synthetic stand-ins for real toxic words.
TOXIC_WORDS = ["zog", "vex", "ñak", "blargful", "blargish"]


def example(doc_id):
    toxic_words = (
        random.Random(doc_id).choices(TOXIC_WORDS, k=3) if doc_id % 4 == 0 else []
    )
    return " ".join(generate_words(doc_id, 80) + toxic_words)


def labels(spark, rows):
    return make_df(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


EDGE_CASE_DOCS = {
    1000: None,
    1001: "",
    1002: " ".join(generate_words(1, 200_000)) + " zog",
    1003: "«ZOG!»/vex",
    1004: "so blargesque",
    1005: "ozog avex",
    1006: example(4),
}


@pytest.fixture(scope="module")
def scored(spark):
    rows = [
        *((doc_id, example(doc_id)) for doc_id in range(600)),
        *EDGE_CASE_DOCS.items(),
        (1003, EDGE_CASE_DOCS[1003]),
        (None, "zog"),
    ]
    label_rows = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)] + [
        (4, 0),
        (401, None),
        (None, 1),
        (5_000, 1),
    ]
    return score_toxicity(
        documents(spark, rows), labels(spark, label_rows), neighbours=5
    ).collect()


def test_classifies_unlabelled_documents_correctly(scored):
    unlabelled = [row for row in scored if 400 <= row.doc_id < 600]
    assert len(unlabelled) == 200 and all(
        row.predicted == (row.doc_id % 4 == 0) for row in unlabelled
    )
    assert np.mean([row.score for row in unlabelled]) == pytest.approx(0.25, abs=0.03)


def test_edge_case_documents(scored):
    expected = [
        (1000, 0),
        (1001, 0),
        (1002, 1),
        (1003, 1),
        (1003, 1),
        (1004, 1),
        (1005, 0),
        (1006, 1),
    ]
    assert_same_rows(
        [(row.doc_id, row.predicted) for row in scored if row.doc_id >= 600], expected
    )
    by_id = {row.doc_id: row for row in scored}
    assert by_id[1000].evidence == [] and 0 < by_id[1000].score == by_id[1001].score
    assert sorted(by_id[1003].terms) == ["vex", "vex*", "zog", "zog*"]
    assert by_id[1006][1:] == by_id[4][1:]


def test_nearest_neighbours_match_brute_force_tf_idf(scored):
    texts = {doc_id: example(doc_id) for doc_id in range(600)}
    vocabulary = sorted({term for row in scored for term in row.terms})
    idf = 1 + np.log(
        [
            (1 + len(scored)) / (1 + sum(term in row.terms for row in scored))
            for term in vocabulary
        ]
    )

    def vectorize(text):
        stems = [
            f"{word[:length]}*"
            for word in text.split()
            for length in STEM_LENGTHS
            if len(word) >= length
        ]
        counts = np.array([(text.split() + stems).count(term) for term in vocabulary])
        weights = (counts > 0) * (1 + np.log(np.maximum(counts, 1))) * idf
        weights = np.append(weights, (1 + np.log(len(text.split()))) * ANY_WORD_WEIGHT)
        return weights / (np.linalg.norm(weights) or 1)

    vectors = np.array([vectorize(text) for text in texts.values()])
    for row in (row for row in scored if row.doc_id in texts):
        cosines = vectors[:400] @ vectors[row.doc_id] * vectors[row.doc_id, :-1].any()
        assert [neighbour.cosine for neighbour in row.evidence] == pytest.approx(
            sorted(cosines[cosines > 0])[::-1][:5]
        )
        assert all(
            neighbour.cosine == pytest.approx(cosines[neighbour.doc_id])
            for neighbour in row.evidence
        )


def test_empty_documents_or_labels(spark):
    assert score_toxicity(documents(spark, []), labels(spark, [(1, 1)])).collect() == []
    [row] = score_toxicity(documents(spark, [(1, "zog")]), labels(spark, [])).collect()
    assert row.score == pytest.approx(0.25) and row.predicted == 0


def build_block_max_index(matrix, block_size):
    rows, terms = np.nonzero(matrix)
    offsets = arrays.sizes_to_offsets((matrix > 0).sum(axis=1))
    return BlockMaxIndex(
        terms, matrix[rows, terms], offsets, matrix.shape[1], block_size
    )


@given(st.integers(0, 1_000), st.integers(1, 9), st.integers(1, 12))
def test_index_matches_brute_force_including_ties(seed, block_size, top_k):
    matrix = np.random.default_rng(seed).choice([0, 0, 0, 0.25, 0.5, 1], size=(41, 6))
    query, scores = matrix[0], matrix[1:] @ matrix[0]
    actual, actual_scores = build_block_max_index(matrix[1:], block_size).nearest(
        np.flatnonzero(query), query[query > 0], top_k
    )
    expected = sorted(np.flatnonzero(scores), key=lambda row: -scores[row])[:top_k]
    assert (
        actual.tolist() == expected
        and actual_scores.tolist() == scores[expected].tolist()
    )


def test_index_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    index = build_block_max_index(np.linspace(0.1, 1, 1_000)[:, None], 10)
    visited = []
    score_block = index._score_block
    monkeypatch.setattr(
        index,
        "_score_block",
        lambda block, *args: visited.append(block) or score_block(block, *args),
    )
    assert index.nearest(np.array([0]), np.array([1.0]), 12)[0].tolist() == list(
        range(999, 987, -1)
    )
    assert visited == [99, 98]
