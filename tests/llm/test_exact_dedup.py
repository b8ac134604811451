from collections import defaultdict
from hashlib import sha256

import pytest

from repocensus.llm.exact_dedup import (
    exact_duplicates,
    build_chunk_recipes,
    with_chunks,
)
from tests.helpers import LARGE_DATA_CONF, assert_same_rows, plans_run, settings
from tests.llm.corpora import documents, fold_case, generate_words

LONG_TEXT = ". ".join(generate_words(1, 40_000))
ROWS = [
    *enumerate(
        [
            None,
            "",
            " ",
            "\n",
            "Same text.",
            "same TEXT.",
            "same text. ",
            "Éa",
            "éa",
            "ÉA",
            "K",
            "k",
        ]
    ),
    *enumerate(
        [
            LONG_TEXT,
            LONG_TEXT.upper(),
            LONG_TEXT[:-1] + "!",
            "x" * 600_000,
            "x" * 600_001,
            "." * 700,
            "😀" * 700,
        ],
        20,
    ),
    *enumerate(["one.two.", "two.one.", "one.one.", "one.", "one.two.\0"], 30),
    *((doc_id, "A hot text.") for doc_id in range(100, 160)),
    (-5, "twice"),
    (-5, "twice"),
]


def brute_force_exact_dedup(rows, normalise=fold_case):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[normalise(text)].append(doc_id)
    return [
        (
            doc_id,
            max(ids),
            len(ids),
            doc_id == max(ids),
            sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    ]


def test_matches_full_text_comparison_without_python_udfs(spark):
    with plans_run(spark) as plans:
        assert_same_rows(
            exact_duplicates(documents(spark, [*ROWS, (None, "no id")])),
            brute_force_exact_dedup(ROWS),
        )
    assert plans and not any(
        keyword in plan for plan in plans for keyword in ("Python", "Arrow", "Pandas")
    )


def test_resolves_chunk_hash_collisions(spark):
    with settings(spark, LARGE_DATA_CONF):
        result_df = exact_duplicates(
            documents(spark, ROWS), phrases_per_chunk=2, hash_bits=1
        )
        assert_same_rows(result_df, brute_force_exact_dedup(ROWS))


def test_case_sensitive_deduplication(spark):
    result_df = exact_duplicates(documents(spark, ROWS[:12]), ignore_case=False)
    assert_same_rows(
        result_df, brute_force_exact_dedup(ROWS[:12], lambda text: text or "")
    )


@pytest.mark.parametrize("phrases_per_chunk", [1, 16])
def test_chunks_concatenate_to_original_text(spark, phrases_per_chunk):
    chunked = with_chunks(documents(spark, ROWS[1:]), phrases_per_chunk).collect()
    assert len(chunked) == len(ROWS) - 1 and all(
        "".join(row.chunks) == row.text for row in chunked
    )


def test_insertion_changes_only_nearby_chunks(spark):
    rows = build_chunk_recipes(
        documents(spark, [(1, LONG_TEXT), (2, "A new start. " + LONG_TEXT)])
    ).collect()
    first, second = (set(row.recipe.hashes) for row in rows)
    assert len(first) > 1000 and len(first & second) > 0.95 * len(first)


def test_empty_input(spark):
    result_df = exact_duplicates(documents(spark, []))
    assert (
        result_df.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
        and result_df.isEmpty()
    )
