import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from repocensus.llm import minhash_dedup
from repocensus.llm.linking import find_spanning_links
from repocensus.llm.minhash import HammingIndex, hashed_shingles, numbered_shingles
from repocensus.llm.minhash_dedup import find_hamming_links, near_duplicates
from tests.helpers import LARGE_DATA_CONF, assert_same_rows, settings
from tests.llm.corpora import (
    connected_components,
    documents,
    fold_case,
    generate_words,
    words,
)


def shingles(text, width):
    tokens = words(fold_case(text))
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_near_dedup(rows, width):
    sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    pairs = combinations([doc_id for doc_id in sets if sets[doc_id]], 2)
    component_ids = connected_components(
        sets,
        [
            (a, b)
            for a, b in pairs
            if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
        ],
    )
    return [
        (
            doc_id,
            len(sets[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id, _ in rows
    ]


def replace_random_words(listed, seed, n_edits):
    positions = set(random.Random(seed).sample(range(len(listed)), n_edits))
    return " ".join(
        f"edit{seed}" if i in positions else word for i, word in enumerate(listed)
    )


def test_edge_case_documents(spark):
    chain = generate_words(1, 200)
    long_doc = generate_words(2, 150_000)
    texts = [
        None,
        "",
        " \n",
        "one",
        "ONE ",
        "one two",
        "two one",
        "É a",
        "é a",
        "a a a a a a",
        "a a a a",
        "a a a",
    ]
    # A Jaccard similarity of 40/50 is exactly at the threshold; 39/49 is just below it.
    texts += [
        " ".join(generate_words(seed, 60)[:length])
        for seed, length in [(3, 43), (3, 53), (4, 42), (4, 52)]
    ]
    texts += [
        " ".join(chain[start : start + 100]) for start in (40, 0, 32, 8, 24, 16, 70)
    ]
    texts += [
        " ".join(long_doc),
        replace_random_words(long_doc, 1, 50),
        " ".join(long_doc[:75_000] + generate_words(5, 75_000)),
    ]
    rows = [*enumerate(texts, -3), (90, "given twice"), (90, "given twice")]
    result_df = near_duplicates(
        documents(spark, [*rows, (None, "one")]), shingle_words=4
    )
    assert_same_rows(result_df, brute_force_near_dedup(rows, 4))


def test_slicing_large_groups_preserves_links(spark, monkeypatch):
    for name, value in {
        "KEYS_PER_SHARD": 4_000,
        "SIGNATURES_PER_SLICE": 40,
        "SHINGLES_PER_SLICE": 12_000,
    }.items():
        monkeypatch.setattr(minhash_dedup, name, value)
    base = generate_words(1, 150)
    texts = [replace_random_words(base, seed, 5 - seed % 5) for seed in range(120)]
    texts += [f"{text} more" for text in texts[::5]] + [" ".join(base)] * 40
    texts += [" ".join(base[:100] + generate_words(seed, 20)) for seed in range(10, 50)]
    rows = list(enumerate(texts))
    with settings(spark, LARGE_DATA_CONF):
        assert_same_rows(
            near_duplicates(documents(spark, rows)), brute_force_near_dedup(rows, 5)
        )


def test_empty_input(spark):
    assert near_duplicates(documents(spark, [])).collect() == []


def test_rejects_threshold_too_low_for_index_radius(spark):
    with pytest.raises(ValueError, match="radius"):
        near_duplicates(documents(spark, []), threshold=0.5)


def test_hamming_join_matches_brute_force_components(spark):
    index = HammingIndex(chunks=3, chunk_size=5, errors=1, bits=2)
    signatures = np.random.default_rng(0).integers(
        4, size=(700, index.length), dtype=np.uint8
    )
    pairs_within_radius = np.argwhere(
        (signatures[:, None] != signatures).sum(axis=2) <= index.radius
    ).tolist()
    df = spark.createDataFrame(
        pa.table({"id": range(700), "signature": [row.tobytes() for row in signatures]})
    )
    expected = connected_components(range(700), pairs_within_radius)
    assert 300 < len(set(expected.values())) < 650
    assert (
        connected_components(range(700), find_hamming_links(df, 700, index).collect())
        == expected
    )


def test_link_count_is_linear_when_all_members_match(spark):
    members_df, details_df = (
        spark.range(2_000).selectExpr("id", expr)
        for expr in ("7L as group", "1 as weight")
    )
    groups_df = spark.sql("select 7L as group, 2000 as weight, 0L as pivot")

    def make_matcher(rows):
        assert len(rows) < 200
        return lambda row, others: np.ones(len(others), bool)

    assert_same_rows(
        find_spanning_links(members_df, groups_df, details_df, make_matcher, 100),
        [(n, 0) for n in range(1, 2_000)],
    )


@given(st.randoms(), st.integers(0, 2), st.sampled_from([1, 4, 8]))
def test_signatures_within_radius_share_a_key(rng, errors, bits):
    index = HammingIndex(chunks=4, chunk_size=5, errors=errors, bits=bits)
    pair = np.array(
        [[rng.randrange(1 << bits) for _ in range(index.length)]] * 2, np.uint8
    )
    pair[1, rng.sample(range(index.length), index.radius)] ^= 1
    first, second = index.keys(pair)
    assert (first == second).any()


def test_signature_distance_distribution_matches_independent_hashes():
    index = HammingIndex()
    texts = [
        " ".join(generate_words(seed, 104)[:length])
        for seed in range(1000)
        for length in (84, 104)
    ]
    signatures = index.sign(*hashed_shingles(pa.array(texts), 5))
    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(0.2 * index.length, rel=0.03)
    assert distances.std() == pytest.approx((0.16 * index.length) ** 0.5, rel=0.1)
    assert distances.max() <= index.radius


@given(
    st.lists(st.text("abAÉé \n\x0b\x1c\xa0", max_size=30), min_size=1, max_size=5),
    st.integers(1, 5),
)
def test_shingle_set_sizes_and_overlaps_match_reference(texts, width):
    expected = [shingles(text, width) for text in texts]
    for shingle_func in hashed_shingles, numbered_shingles:
        values, offsets = shingle_func(pa.array(["sliced off", *texts])[1:], width)
        actual = [set(part.tolist()) for part in np.split(values, offsets[1:-1])]
        assert np.diff(offsets).tolist() == list(map(len, expected))
        assert [len(a & b) for a, b in combinations(actual, 2)] == [
            len(a & b) for a, b in combinations(expected, 2)
        ]
