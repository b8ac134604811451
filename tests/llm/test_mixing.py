from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, xxhash64

from repocensus.llm.mixing import assign_cyclic_weights, mix_sources
from repocensus.llm.queries import build_production_mix
from tests.helpers import LARGE_DATA_CONF, assert_same_rows, settings, to_tuples
from tests.llm.corpora import make_df, words

SOURCES = ["hot"] * 6 + ["Small", "b", "b", "é", None, "", "null"]
ROWS = [
    (doc_id, "word\t" * (1 + doc_id * 7 % 23), SOURCES[doc_id % len(SOURCES)])
    for doc_id in range(1_300)
]
ROWS += [
    (-1, None, "hot"),
    (-2, " ", "only empty"),
    (-3, "long\xa0word " * 200_000, "zz huge"),
]


def make_docs_df(spark, rows):
    return make_df(spark, rows, doc_id=pa.int64(), text=pa.string(), source=pa.string())


def make_weights_df(spark, **weights_by_source):
    return spark.createDataFrame(
        list(weights_by_source.items()), "source string, weight int"
    )


@pytest.fixture(scope="module")
def mix(spark):
    docs_df = make_docs_df(spark, [*ROWS, ROWS[0], (None, "no id", "ghost")])
    return mix_sources(
        docs_df,
        assign_cyclic_weights(docs_df, (3, 1, 2)),
        budget_ratio=0.1,
        max_epochs=2,
    )


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    sorted_sources = [
        "",
        "Small",
        "b",
        "hot",
        "null",
        "only empty",
        "zz huge",
        "é",
        None,
    ]
    assert_same_rows(
        assign_cyclic_weights(make_docs_df(spark, ROWS), (3, 1, 2)),
        zip(sorted_sources, [3.0, 1.0, 2.0] * 3),
    )


def test_redistributes_source_shortfall_by_weight(spark):
    docs_df = make_docs_df(
        spark,
        [(n, "w " * size, "abcde"[n]) for n, size in enumerate([10, 60, 400, 500, 30])],
    )
    mixed_df = mix_sources(
        docs_df,
        make_weights_df(spark, a=5, b=2, c=1, d=3),
        budget_ratio=0.5,
        max_epochs=2,
    ).documents
    assert_same_rows(
        mixed_df.select("doc_id", "target"), enumerate([20.0, 120.0, 90.0, 270.0, 0.0])
    )


def test_order_matches_reference_weighted_fair_queue(mix):
    sources = {doc_id: source for doc_id, _, source in ROWS}
    cumulative_words = Counter()
    entries = []
    shuffled = (
        mix.documents.filter("size > 0").orderBy(xxhash64("doc_id", lit(0))).collect()
    )
    for epoch in range(2):
        for row in shuffled:
            cumulative_words[sources[row.doc_id]] += row.size
            entries.append(
                (
                    cumulative_words[sources[row.doc_id]] / row.target,
                    epoch,
                    row.doc_id,
                    row.size,
                )
            )
    budget = 0.1 * sum(row.size for row in shuffled)
    start = 0
    expected = []
    for _, epoch, doc_id, size in sorted(entries):
        if start + size <= budget:
            expected.append((doc_id, epoch, start))
        start += size
    assert_same_rows(mix.order, expected)
    copies = Counter(doc_id for doc_id, _, _ in expected)
    sizes = {n: len(words(text)) for n, text, _ in ROWS}
    expected_summary = [
        (doc_id, size, size * copies[doc_id], copies[doc_id])
        for doc_id, size in sizes.items()
    ]
    assert_same_rows(
        mix.documents.select("doc_id", "size", "taken", "copies"), expected_summary
    )


def test_source_totals_approximate_targets_regardless_of_partitioning(spark):
    expected = to_tuples(build_production_mix(make_docs_df(spark, ROWS[:-1])).documents)
    with settings(spark, LARGE_DATA_CONF):
        assert_same_rows(
            build_production_mix(make_docs_df(spark, ROWS[-2::-1])).documents, expected
        )
    sources = {doc_id: source for doc_id, _, source in ROWS}
    words_by_source = Counter()
    targets = {}
    for doc_id, _, _, target, sampled_words, _ in expected:
        words_by_source[sources[doc_id]] += sampled_words
        targets[sources[doc_id]] = target
    assert words_by_source == pytest.approx(targets, abs=60)


def test_ties_resolve_to_smaller_doc_id(spark):
    docs_df = make_docs_df(spark, [(2, "a b", "x"), (1, "c d", "y")])
    assert to_tuples(
        mix_sources(docs_df, make_weights_df(spark, x=1, y=1), budget_ratio=0.5).order
    ) == [(1, 0, 0)]


def test_empty_input(spark):
    assert build_production_mix(make_docs_df(spark, [])).documents.collect() == []
