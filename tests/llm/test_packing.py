import random
import struct
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from repocensus.llm.packing import assemble_sequences, pack_documents
from repocensus.llm.packing_plan import best_fit_decreasing, plan_sequences
from repocensus.llm.tokens import CachingEncoder, read_tokenizer
from tests.helpers import LARGE_DATA_CONF, assert_same_rows, settings, to_tuples
from tests.llm.corpora import documents, generate_words

CAPACITY = 64
TEXTS = [
    None,
    "",
    "a" + " a" * 62,
    "a" + " a" * 63,
    "é 😀\n\n <|endoftext|>",
    " ".join(generate_words(0, 30_000)),
]
TEXTS += [" ".join(generate_words(seed, seed % 17)) for seed in range(150)] + [
    "the same"
] * 80
ROWS = [*enumerate(TEXTS), (4, TEXTS[4])]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(read_tokenizer())


@pytest.fixture(scope="module")
def encoder():
    return CachingEncoder(read_tokenizer())


@pytest.fixture(scope="module")
def packed(spark):
    return pack_documents(documents(spark, [*ROWS, (None, "no id")]), CAPACITY)


def test_pieces_match_token_ids_chunked_from_end(packed, tokenizer):
    expected = []
    for doc_id, text in ROWS:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, (start, stop) in enumerate(
            pairwise([0, *range(len(ids), 0, -CAPACITY)[::-1]])
        ):
            checksum = zlib.crc32(struct.pack(f"<{stop - start}I", *ids[start:stop]))
            expected.append(
                (doc_id, piece, start, stop - start, checksum, ids[start:stop])
            )
    assert_same_rows(packed.drop("sequence_id", "offset"), expected)


def test_packs_into_minimum_number_of_sequences_without_gaps(packed):
    sequences = defaultdict(list)
    for piece in packed.orderBy("offset").collect():
        assert piece.offset == len(sequences[piece.sequence_id])
        sequences[piece.sequence_id] += piece.ids
    assert max(map(len, sequences.values())) == CAPACITY
    assert sorted(sequences) == list(
        range(-(-sum(map(len, sequences.values())) // CAPACITY))
    )
    assert (
        dict(assemble_sequences(packed).select("sequence_id", "ids").collect())
        == sequences
    )


def test_packing_is_independent_of_partitioning(spark, packed):
    expected = to_tuples(packed.drop("ids"))
    with settings(spark, LARGE_DATA_CONF):
        assert_same_rows(
            pack_documents(documents(spark, ROWS[::-1]), CAPACITY, keep_ids=False),
            expected,
        )


def test_empty_input(spark):
    assert pack_documents(documents(spark, [])).collect() == []


_SNIPPETS = st.sampled_from(
    [*"aZé1,.'!  \n\t\xa0😀\0", "'s", "the", "<|endoftext|>", "\r\n"]
)


@hypothesis_settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.lists(_SNIPPETS, max_size=12).map("".join), max_size=4), max_size=3
    )
)
def test_caching_encoder_matches_tokenizer(tokenizer, encoder, batches):
    encoded = encoder.encode([pa.array(texts, pa.string()) for texts in batches])
    actual = [
        [ids[start:stop].tolist() for start, stop in pairwise(offsets)]
        for ids, offsets in encoded
    ]
    assert actual == [
        [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
        for texts in batches
    ]


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 10) | st.integers(1, 10**12)))
def test_plan_assigns_each_piece_exactly_once(histogram):
    for plan in plan_sequences(histogram, 40), best_fit_decreasing(histogram, 40):
        assigned_counts = Counter()
        for pattern, count in plan.items():
            assert 0 < sum(pattern) <= 40 and count > 0
            for length in pattern:
                assigned_counts[length] += count
        assert assigned_counts == histogram


def test_exact_fit_patterns_outperform_best_fit_decreasing():
    histogram = {51: 6, 27: 6, 26: 6, 23: 12}
    assert best_fit_decreasing(histogram, 100).total() == 11
    assert plan_sequences(histogram, 100) == {(51, 26, 23): 6, (27, 27, 23, 23): 3}


def test_plan_does_not_exceed_histogram_counts():
    assert plan_sequences({6: 1, 2: 1}, 10) == {(6, 2): 1}


@pytest.mark.parametrize("typical", [30, 300, 900])
def test_plan_is_no_worse_than_best_fit_on_lognormal_lengths(typical):
    rng = random.Random(typical)
    histogram = Counter(
        int(rng.lognormvariate(np.log(typical), 1)) % 2048 + 1 for _ in range(20_000)
    )
    assert (
        plan_sequences(histogram, 2048).total()
        <= best_fit_decreasing(histogram, 2048).total()
    )
