import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from repocensus.llm import count_min, substring_dedup
from repocensus.llm.corpus import select_texts
from repocensus.llm.substring_dedup import (
    remove_repeated_passages,
    find_candidate_windows,
)
from tests.helpers import LARGE_DATA_CONF, assert_same_rows, settings
from tests.llm.corpora import documents, make_df, generate_words, words

PASSAGE = generate_words(0, 80)
ROWS = [
    (0, None),
    (1, ""),
    (2, " \t\n"),
    (3, " ".join(generate_words(1, 30) + PASSAGE + generate_words(2, 30))),
    (4, "\n".join(PASSAGE[:49])),
    (5, "\x0b \r\n".join(PASSAGE[5:55])),
    (6, " ".join(PASSAGE).upper()),
    (7, "\xa0".join(PASSAGE)),
    (8, " ".join(generate_words(3, 60) * 3)),
    (9, " é ".join(generate_words(4, 200_000)) + " " + " ".join(PASSAGE)),
    (10, " ".join(PASSAGE[40:] + generate_words(5, 40))),
    (11, " ".join(PASSAGE[60:] + generate_words(5, 35))),
    (12, " ".join(generate_words(6, 70))),
    (12, " ".join(generate_words(6, 70))),
    (-1, " ".join(generate_words(7, 50))),
    *(
        (
            doc_id,
            " ".join(
                generate_words(doc_id, 5)
                + generate_words(7, 50)
                + generate_words(doc_id, 9)
            ),
        )
        for doc_id in range(20, 80)
    ),
]


def brute_force_substring_dedup(rows, window):
    first_doc_by_window = {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        doc_words, removed_positions = words(text), set()
        for start in range(len(doc_words) - window + 1):
            if (
                first_doc_by_window.setdefault(
                    " ".join(doc_words[start : start + window]), doc_id
                )
                < doc_id
            ):
                removed_positions.update(range(start, start + window))
        remaining_words = [
            word for pos, word in enumerate(doc_words) if pos not in removed_positions
        ]
        yield doc_id, len(doc_words), len(removed_positions), remaining_words, sorted(
            removed_positions
        )


def collect_dedup_results(deduped_df):
    return [
        (
            *row[:3],
            words(row.text),
            [pos for span in row.removed for pos in range(*span)],
        )
        for row in deduped_df.collect()
    ]


def test_edge_case_documents(spark):
    deduped_df = remove_repeated_passages(
        documents(spark, [*ROWS, (None, " ".join(PASSAGE))])
    )
    assert_same_rows(
        collect_dedup_results(deduped_df), brute_force_substring_dedup(ROWS, 50)
    )


@pytest.mark.parametrize(("window", "counters_per_key"), [(1, 8), (7, 8), (8, 0)])
def test_matches_brute_force_regardless_of_sketch_size(
    spark, monkeypatch, window, counters_per_key
):
    monkeypatch.setattr(substring_dedup, "WINDOWS_PER_SHARD", 500)
    rng = random.Random(window)
    rows = [
        (doc_id, " ".join(rng.choices("abcé", k=rng.randrange(60))))
        for doc_id in range(200)
    ]
    with settings(spark, LARGE_DATA_CONF):
        deduped_df = remove_repeated_passages(
            documents(spark, rows), window, counters_per_key=counters_per_key
        )
        assert_same_rows(
            collect_dedup_results(deduped_df), brute_force_substring_dedup(rows, window)
        )


def test_preserves_whitespace_in_remaining_text(spark):
    deduped_df = remove_repeated_passages(
        documents(spark, [(1, "a b c"), (2, " x\n\ny a  b\tc z\r\nq ")]), 3
    )
    assert_same_rows(
        deduped_df.select("doc_id", "text"), [(1, "a b c"), (2, " x\n\ny z\r\nq ")]
    )


def test_sketch_filters_out_nearly_all_unique_windows(spark):
    docs = select_texts(
        documents(
            spark,
            [(doc_id, " ".join(generate_words(doc_id, 1049))) for doc_id in range(100)],
        )
    )
    candidate_count = sum(
        sum(row.stops) - sum(row.starts)
        for row in find_candidate_windows(docs, 50).collect()
    )
    assert candidate_count < 0.02 * 100 * 1000


def test_sketch_merges_counts_across_partitions(spark):
    keys = np.random.default_rng(0).integers(-(1 << 63), 1 << 63, 3000).tolist()
    rows = [(random.Random(seed).sample(keys, 30),) for seed in range(100)]
    sketch = count_min.build_sketch(
        make_df(spark, rows, keys=pa.list_(pa.int64())), width=10_000
    )
    candidates_df = count_min.filter_repeated_keys(
        spark.createDataFrame(pa.table({"key": keys})), sketch
    )
    counts = Counter(key for (row_keys,) in rows for key in row_keys)
    assert (
        {key for key in keys if counts[key] > 1}
        <= {row.key for row in candidates_df.collect()}
        < set(keys)
    )


def test_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
