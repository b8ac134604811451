"""Language identification using a bidirectional recurrent network over UTF-8 bytes.

The network (see ``byte_gru``) is trained on a bounded sample of labelled text collected with Spark. Each task then
classifies every byte of its documents and averages the probabilities per document, without a shuffle. Inference
runs on consecutive windows of the training window size, which bounds memory use for texts of any length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    element_at,
    greatest,
    isnotnull,
    lit,
    map_from_arrays,
    octet_length,
    sqrt,
    substring,
    when,
)

from repocensus.llm import arrays, byte_gru
from repocensus.llm.corpus import draw, select_texts
from repocensus.operators.skew import broadcast_if_small
from repocensus.workers import map_batches
from repocensus.workspace import materialize_observed

UNDETERMINED = "und"
WINDOW_BYTES = 64
_EXCERPT_BYTES = 1024
_WINDOWS_PER_STEP = 96
_WINDOWS_PER_PASS = 768


class LanguageModel(NamedTuple):
    languages: list[str]
    network: byte_gru.Network


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return byte tokens of shape (time, window), with one window per start offset, padded from its stop offset."""
    positions = starts + np.arange(WINDOW_BYTES)[:, None]
    return np.where(
        positions < stops, data.take(positions, mode="clip"), np.intp(byte_gru.PADDING)
    )


def _sample_training_data(docs: DataFrame, max_examples: int, seed: int) -> pa.Table:
    """Return a random excerpt per sampled text, weighting languages by the square root of their document count."""
    labelled = select_texts(docs, col("lang").cast("string")).filter(
        isnotnull("lang") & col("text").rlike(r"\p{L}")
    )
    lang_counts, metrics = materialize_observed(
        labelled.groupBy("lang").count(), roots=F.sum(sqrt("count"))
    )
    start = 1 + draw("doc_id", seed + 1) * greatest(
        octet_length("text") - _EXCERPT_BYTES, lit(0)
    )
    excerpts = labelled.select(
        "doc_id",
        "lang",
        substring(col("text").cast("binary"), start.cast("int"), _EXCERPT_BYTES).alias(
            "text"
        ),
    )
    # About N rows have a sort key below N, so the filter removes most rows before the sort and limit.
    sort_key = draw("doc_id", seed) * sqrt("count") * (metrics["roots"] or 0)
    candidates = excerpts.join(broadcast_if_small(lang_counts), "lang").filter(
        sort_key < 1.25 * max_examples
    )
    return (
        candidates.orderBy(sort_key, "lang", "text")
        .limit(max_examples)
        .select("lang", "text")
        .toArrow()
    )


def train_language_model(
    docs: DataFrame,
    *,
    max_examples: int = 8_000,
    units: int = 12,
    steps: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train on at most ``max_examples`` (``doc_id``, ``text``, ``lang``) rows. The id is used only for sampling.

    Rows with no language label or no letters are skipped, and identical excerpts are deduplicated.
    """
    sample = (
        _sample_training_data(docs, max_examples, seed)
        .group_by(["lang", "text"])
        .aggregate([])
    )
    sample = sample.sort_by([("lang", "ascending"), ("text", "ascending")])
    languages = pc.unique(sample["lang"])
    rng = np.random.default_rng(seed)
    network = byte_gru.init_network(len(languages), units, 8, rng)

    def generate_batches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        data, offsets = arrays.text_bytes(sample["text"].combine_chunks())
        labels = pc.index_in(sample["lang"], languages).to_numpy()
        while True:
            row_indices = rng.integers(len(labels), size=_WINDOWS_PER_STEP)
            stops = offsets[row_indices + 1]
            yield _extract_windows(
                data, rng.integers(offsets[row_indices], stops), stops
            ), labels[row_indices]

    if len(languages) > 1:
        byte_gru.train(network, generate_batches(), steps)
    return LanguageModel(languages.to_pylist(), network)


def _pool_predictions(model: LanguageModel, documents: pa.Array) -> np.ndarray:
    """Return the mean per-byte probability and the fraction of bytes assigned to each language, for each text."""
    data, offsets = arrays.text_bytes(documents)
    window_counts = -(-np.diff(offsets) // WINDOW_BYTES)
    doc_indices = arrays.offsets_to_row_indices(arrays.sizes_to_offsets(window_counts))
    starts = offsets[doc_indices] + WINDOW_BYTES * arrays.concat_ranges(
        np.zeros_like(window_counts), window_counts
    )
    totals = np.zeros((2, len(documents), len(model.languages)))
    for batch_start in range(
        0, len(starts) if model.languages else 0, _WINDOWS_PER_PASS
    ):
        batch = slice(batch_start, batch_start + _WINDOWS_PER_PASS)
        tokens = _extract_windows(data, starts[batch], offsets[doc_indices[batch] + 1])
        probabilities = byte_gru.predict_probabilities(model.network, tokens)
        is_byte = (tokens != byte_gru.PADDING)[:, None]
        is_predicted = (
            probabilities == probabilities.max(axis=1, keepdims=True)
        ) & is_byte
        np.add.at(
            totals[0],
            doc_indices[batch],
            (probabilities * is_byte).sum(axis=0).T.astype(float),
        )
        np.add.at(
            totals[1],
            doc_indices[batch],
            is_predicted.view(np.uint8).sum(axis=0, dtype=np.uint8).T.astype(float),
        )
    return np.minimum(totals / np.maximum(np.diff(offsets), 1)[:, None], 1)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each (``doc_id``, ``text``) row, using the full text without truncation.

    Returns ``doc_id``, ``lang_pred``, its mean probability as ``score``, and two maps keyed by language: mean
    ``probabilities`` and ``byte_shares``, which help detect mixed-language texts. Ties go to the language that sorts
    first. Null texts and texts with no letters are labelled ``und`` with score 0, as are all texts if the model had
    no training data. Duplicate input rows are preserved.
    """

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_text_batches(batches):
            offsets = np.arange(len(batch) + 1) * len(model.languages)
            means, shares = (
                arrays.to_list_array(values.ravel(), offsets)
                for values in _pool_predictions(model, batch["text"])
            )
            yield batch.drop_columns("text").append_column(
                "means", means
            ).append_column("shares", shares)

    flagged = select_texts(docs).withColumn(
        "is_known", col("text").rlike(r"\p{L}") & lit(bool(model.languages))
    )
    pooled = map_batches(
        flagged,
        predict_batches,
        "doc_id long, is_known boolean, means array<double>, shares array<double>",
    )
    languages = lit(model.languages).cast("array<string>")
    is_known = col("is_known")
    top_score = array_max("means")
    predicted_lang = element_at(
        languages, array_position("means", top_score).cast("int")
    )
    return pooled.select(
        "doc_id",
        when(is_known, predicted_lang).otherwise(UNDETERMINED).alias("lang_pred"),
        when(is_known, top_score).otherwise(0.0).alias("score"),
        when(is_known, map_from_arrays(languages, "means")).alias("probabilities"),
        when(is_known, map_from_arrays(languages, "shares")).alias("byte_shares"),
    )
