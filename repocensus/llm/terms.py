"""Term extraction and feature selection for binary text classification.

A term is either a lowercase alphanumeric token or a stem: a token prefix followed by '*'. Stems
match inflections and compounds that do not appear in the training examples.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, log, when

from repocensus.llm import arrays
from repocensus.workers import map_batches

STEM_LENGTHS = range(3, 9)
# A term is discriminative if it is this many times more likely in positive examples and the G-test gives p < 0.001.
_MIN_LIFT, _MIN_EVIDENCE = 16, 10.8


def _extract_prefixes(tokens: pa.Array) -> pa.Array:
    return pc.utf8_slice_codeunits(tokens, 0, STEM_LENGTHS[0])


def _extract_terms(
    words: arrays.TokenizedTexts, known_terms: pa.Array | None = None
) -> tuple[pa.Array, np.ndarray]:
    """Return a vocabulary's terms and their source word indices, filtered by the prefixes of ``known_terms`` if given."""
    normalized = pc.ascii_trim(pc.utf8_lower(words.vocabulary), ".,")
    is_alnum = pc.utf8_is_alnum(normalized).to_numpy(zero_copy_only=False)
    split = pc.split_pattern_regex(normalized.filter(~is_alnum), r"[^\p{L}\p{M}\p{N}]+")
    tokens = pa.concat_arrays([normalized.filter(is_alnum), split.flatten()])
    token_word_ids = np.append(
        np.flatnonzero(is_alnum),
        np.flatnonzero(~is_alnum)[pc.list_parent_indices(split).to_numpy()],
    )
    lengths = pc.utf8_length(tokens).to_numpy()
    if known_terms is not None:
        lengths = lengths * pc.is_in(
            _extract_prefixes(tokens), _extract_prefixes(known_terms)
        ).to_numpy(zero_copy_only=False)
    terms = [tokens.filter(lengths > 0)]
    word_ids = [token_word_ids[lengths > 0]]
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(tokens.filter(lengths >= length), 0, length)
        terms.append(pc.binary_join_element_wise(stems, "*", ""))
        word_ids.append(token_word_ids[lengths >= length])
    return pa.concat_arrays(terms), np.concatenate(word_ids)


def _count_terms(
    words: arrays.TokenizedTexts, term_ids: np.ndarray, word_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, term id and count of each distinct pair, sorted by text and then term."""
    terms_per_word = np.bincount(word_ids, minlength=len(words.vocabulary))
    matched_positions = np.flatnonzero(terms_per_word[words.codes])
    codes = words.codes[matched_positions]
    row_idx = np.searchsorted(words.bounds, matched_positions, "right") - 1
    matches = term_ids[np.argsort(word_ids)][
        arrays.concat_ranges(
            arrays.sizes_to_offsets(terms_per_word)[codes], terms_per_word[codes]
        )
    ]
    pairs, counts = np.unique(
        np.repeat(row_idx, terms_per_word[codes]) << 32 | matches, return_counts=True
    )
    return pairs >> 32, pairs.astype(np.int32), counts.astype(np.int32)


def _count_terms_by_class(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the ``positive`` and ``negative`` examples with at least ``times`` occurrences of each ``term``."""
    for examples in arrays.slice_text_batches(batches):
        words = arrays.split_words(examples["text"])
        terms, word_ids = _extract_terms(words)
        terms = terms.dictionary_encode()
        row_idx, term_ids, counts = _count_terms(
            words, terms.indices.to_numpy(), word_ids
        )
        is_positive = examples["label"].to_numpy(zero_copy_only=False)[row_idx]
        for min_count in 1, 2:
            positive, negative = (
                np.bincount(
                    term_ids[class_mask & (counts >= min_count)],
                    minlength=len(terms.dictionary),
                )
                for class_mask in (is_positive, ~is_positive)
            )
            columns = [
                terms.dictionary,
                np.full(len(positive), min_count),
                positive,
                negative,
            ]
            yield pa.record_batch(
                columns, ["term", "times", "positive", "negative"]
            ).filter(positive + negative > 0)


def select_discriminative_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """Return the terms in ``text`` most significantly associated with a true ``label``.

    A term can qualify on presence or on repeated occurrence; the latter is a stronger signal in small samples.
    """
    n_positive, n_negative = examples.selectExpr(
        "count_if(label)", "count_if(not label)"
    ).first()
    if not n_positive or not n_negative:
        return []
    counts = map_batches(
        examples,
        _count_terms_by_class,
        "term string, times long, positive long, negative long",
    )
    counts = counts.groupBy("term", "times").agg(
        *(F.sum(name).alias(name) for name in ("positive", "negative"))
    )
    positive = col("positive")
    negative = col("negative")
    rate = (positive + negative) / (n_positive + n_negative)
    cells = [(positive, n_positive * rate), (negative, n_negative * rate)]
    cells += [
        (n_positive - positive, n_positive * (1 - rate)),
        (n_negative - negative, n_negative * (1 - rate)),
    ]
    g_statistic = 2 * sum(
        when(observed > 0, observed * log(observed / expected)).otherwise(0)
        for observed, expected in cells
    )
    lift = positive / n_positive / ((negative + 0.5) / n_negative)
    discriminative = counts.filter((lift >= _MIN_LIFT) & (g_statistic >= _MIN_EVIDENCE))
    ranked = (
        discriminative.groupBy("term")
        .agg(F.max(g_statistic).alias("evidence"))
        .orderBy(desc("evidence"), "term")
    )
    return [row.term for row in ranked.limit(max_terms).collect()]


def vectorize_terms(df: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Replace ``text`` with ``n_words``, ``terms`` (vocabulary indices) and their ``counts``."""

    def vectorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        known_terms = pa.array(vocabulary, pa.string())
        for batch in arrays.slice_text_batches(batches, 2 * arrays.SLICE_BYTES):
            words = arrays.split_words(batch["text"])
            terms, word_ids = _extract_terms(words, known_terms)
            term_ids = pc.index_in(terms, known_terms).fill_null(-1).to_numpy()
            row_idx, term_ids, counts = _count_terms(
                words, term_ids[term_ids >= 0], word_ids[term_ids >= 0]
            )
            offsets = np.searchsorted(row_idx, np.arange(len(batch) + 1))
            batch = batch.drop_columns("text").append_column(
                "n_words", pa.array(np.diff(words.bounds))
            )
            batch = batch.append_column(
                "terms", arrays.to_list_array(term_ids, offsets)
            )
            yield batch.append_column("counts", arrays.to_list_array(counts, offsets))

    passthrough_schema = df.drop("text").schema.toNullable().toDDL()
    return map_batches(
        df,
        vectorize_batches,
        f"{passthrough_schema}, n_words long, terms array<int>, counts array<int>",
    )
