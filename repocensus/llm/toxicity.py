"""Toxicity scoring with k-nearest neighbours, returning the nearest labelled examples as evidence.

Abuse is often only a few words in a long text, so similarity over all words would mostly reflect language and topic.
Texts are therefore compared on the terms associated with toxicity in the examples, plus a word-count feature
that distinguishes an isolated match in a long text from concentrated abuse. The search over these features is
exact: it uses TF-IDF vectors, with corpus-wide document frequencies, and cosine similarity from a ``BlockMaxIndex``.
Votes are weighted by similarity and converted to probabilities by a logistic curve fitted to leave-one-out votes.

The examples are a bounded sample, and all data collected to the driver is bounded too. The corpus is processed on
executors and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    explode,
    expr,
    lit,
    split,
    transform,
)

from repocensus.llm import arrays
from repocensus.llm.block_max import BlockMaxIndex
from repocensus.llm.corpus import sample, select_texts
from repocensus.llm.terms import select_discriminative_terms, vectorize_terms
from repocensus.workers import map_batches
from repocensus.workspace import materialize, materialize_observed, run_concurrently

# Used in place of an inverse document frequency for the word-count feature.
ANY_WORD_WEIGHT = 2.0
_VOTE_POWER = 3
# Weight of the base-rate prior, equivalent to a neighbour with a cosine of 0.46. Distant neighbours can't outweigh it.
_PRIOR_VOTE = 0.1
_BLOCK_SIZE = 1024

RaggedVectors = tuple[np.ndarray, np.ndarray, np.ndarray]
"""Sparse rows in CSR form: indices, values and row offsets."""


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_per_class: int
) -> tuple[DataFrame, float]:
    """Return up to ``max_per_class`` distinct texts per class, and the smoothed toxicity rate over all labels."""
    doc_labels = labels.select(
        col("doc_id").cast("long"), col("toxic").cast("boolean")
    ).dropna()
    doc_labels = (
        doc_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("label"))
        .join(docs, "doc_id", "left_semi")
    )
    doc_labels, counts = materialize_observed(
        doc_labels, toxic=count_if("label"), clean=count_if(~col("label"))
    )
    toxic = sample(doc_labels.filter("label"), "doc_id", max_per_class, counts["toxic"])
    clean = sample(
        doc_labels.filter("not label"), "doc_id", max_per_class, counts["clean"]
    )
    sampled_docs = docs.join(broadcast(toxic.union(clean)), "doc_id")
    deduplicated = sampled_docs.groupBy("text", "label").agg(
        F.min("doc_id").alias("doc_id")
    )
    return materialize(deduplicated), (counts["toxic"] + 0.5) / (
        counts["toxic"] + counts["clean"] + 2
    )


def _build_tfidf_vectors(
    term_vectors: pa.Table | pa.RecordBatch, idf: np.ndarray
) -> RaggedVectors:
    """Build L2-normalized TF-IDF vectors from ``vectorize_terms`` output, with the word-count feature last."""
    (terms, offsets), (counts, _) = arrays.from_list_array(
        term_vectors["terms"]
    ), arrays.from_list_array(term_vectors["counts"])
    n_words = term_vectors["n_words"].to_numpy()
    terms = np.insert(terms, offsets[1:][n_words > 0], len(idf) - 1)
    counts = np.insert(counts, offsets[1:][n_words > 0], n_words[n_words > 0])
    offsets = offsets + arrays.sizes_to_offsets(n_words > 0)
    weights = (1 + np.log(counts)) * idf[terms]
    row_idx = arrays.offsets_to_row_indices(offsets)
    return (
        terms,
        weights / np.sqrt(np.bincount(row_idx, weights * weights))[row_idx],
        offsets,
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


@dataclass(frozen=True)
class _KnnClassifier:
    """Similarity-weighted k-nearest neighbours classifier over the labelled examples."""

    idf: np.ndarray
    index: BlockMaxIndex
    doc_ids: np.ndarray
    is_toxic: np.ndarray
    neighbours: int
    base_rate: float
    calibration: tuple[float, ...] = (1.0, 0.0, 0.0)

    def search(
        self, term_vectors: pa.Table | pa.RecordBatch, count: int
    ) -> RaggedVectors:
        """Return each vector's nearest examples and cosines. Texts without a discriminative term get no neighbours."""
        terms, weights, offsets = _build_tfidf_vectors(term_vectors, self.idf)
        empty_result = np.empty(0, np.int64), np.empty(0)
        results = [
            (
                self.index.nearest(terms[start:stop], weights[start:stop], count)
                if stop - start > 1
                else empty_result
            )
            for start, stop in pairwise(offsets.tolist())
        ]
        nearest, cosines = map(np.concatenate, zip(empty_result, *results))
        return (
            nearest,
            cosines,
            arrays.sizes_to_offsets([len(examples) for examples, _ in results]),
        )

    def votes(
        self, nearest: np.ndarray, cosines: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return each row's calibration features: vote log-odds, a has-votes indicator and a no-votes indicator."""
        sum_by_row = partial(
            np.bincount,
            arrays.offsets_to_row_indices(offsets),
            minlength=len(offsets) - 1,
        )
        weights = cosines**_VOTE_POWER
        is_toxic = self.is_toxic[nearest]
        toxic = sum_by_row(weights * is_toxic)
        clean = sum_by_row(weights * ~is_toxic)
        odds = (toxic + _PRIOR_VOTE * self.base_rate) / (
            clean + _PRIOR_VOTE * (1 - self.base_rate)
        )
        return np.column_stack([np.log(odds), toxic + clean > 0, toxic + clean == 0])

    def judge(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest, cosines, offsets = results = self.search(batch, self.neighbours)
            evidence = pa.StructArray.from_arrays(
                [self.doc_ids[nearest], self.is_toxic[nearest], cosines],
                ["doc_id", "toxic", "cosine"],
            )
            scores = _sigmoid((self.votes(*results) * self.calibration).sum(axis=1))
            scored = batch.select(["doc_id", "terms"]).append_column(
                "score", pa.array(scores)
            )
            yield scored.append_column(
                "evidence", arrays.to_list_array(evidence, offsets)
            )


def _calibrate(model: _KnnClassifier, examples: pa.Table) -> _KnnClassifier:
    """Fit Platt scaling on leave-one-out votes, reweighting the classes to the corpus base rate."""
    nearest, cosines, offsets = model.search(examples, model.neighbours + 1)
    features = model.votes(
        nearest, cosines * (nearest != arrays.offsets_to_row_indices(offsets)), offsets
    )
    is_toxic = model.is_toxic
    class_priors = np.where(is_toxic, model.base_rate, 1 - model.base_rate)
    weights = (
        class_priors
        * len(features)
        / np.bincount(is_toxic, minlength=2)[is_toxic.astype(int)]
    )
    # A unit L2 penalty towards the initial coefficients keeps the fit finite when the classes are separable.
    coefs = initial_coefs = np.array(model.calibration)
    hessian_bound = (features.T * weights) @ features / 4 + np.eye(len(coefs))
    for _ in range(500):
        gradient = (
            (weights * (_sigmoid(features @ coefs) - is_toxic)) @ features
            + coefs
            - initial_coefs
        )
        coefs = coefs - np.linalg.solve(hessian_bound, gradient)
    return replace(model, calibration=tuple(coefs))


def _fit_classifier(
    examples: pa.Table, idf: np.ndarray, neighbours: int, base_rate: float
) -> _KnnClassifier:
    # Sort so that examples with the same terms share blocks, which lets searches prune the other blocks.
    sort_keys = list(
        zip(*(examples[name].to_pylist() for name in ("terms", "n_words", "doc_id")))
    )
    examples = examples.take(
        np.array(sorted(range(len(sort_keys)), key=sort_keys.__getitem__), np.int64)
    )
    index = BlockMaxIndex(*_build_tfidf_vectors(examples, idf), len(idf), _BLOCK_SIZE)
    model = _KnnClassifier(
        idf,
        index,
        examples["doc_id"].to_numpy(),
        examples["label"].to_numpy(),
        neighbours,
        base_rate,
    )
    return _calibrate(model, examples)


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    labelled_docs: DataFrame | None = None,
    neighbours: int = 15,
    max_examples: int = 16_000,
    max_terms: int = 4_096,
) -> DataFrame:
    """Score documents (``doc_id``, ``text``) for toxicity using ``labels`` (``doc_id``, ``toxic``).

    The labels refer to ``labelled_docs``, which defaults to ``docs``. At most ``max_examples`` examples are sampled,
    up to half from each class. Returns ``doc_id``, ``score``, ``predicted``, the text's ``terms`` associated
    with toxicity, and its nearest examples as ``evidence``. Each score depends only on the text, which is never
    truncated; ties between examples are broken deterministically.

    A text with no matching terms, including a null or empty one, gets the toxicity rate among such examples. Null
    labels are ignored, and an id with conflicting labels is treated as toxic. With no labels, every score is 0.25.
    Duplicate rows are preserved.
    """
    training_docs = select_texts(docs if labelled_docs is None else labelled_docs)
    examples, base_rate = _sample_examples(training_docs, labels, max_examples // 2)
    vocabulary = select_discriminative_terms(examples, max_terms)
    vectors, examples = run_concurrently(
        docs.sparkSession,
        *(
            partial(materialize, vectorize_terms(df, vocabulary))
            for df in (select_texts(docs), examples)
        ),
    )

    doc_frequencies = dict(
        vectors.select(explode("terms").alias("term")).groupBy("term").count().collect()
    )
    idf = (
        1
        + np.log1p(vectors.count())
        - np.log1p([doc_frequencies.get(term, 0) for term in range(len(vocabulary))])
    )
    model = _fit_classifier(
        examples.toArrow(), np.append(idf, ANY_WORD_WEIGHT), neighbours, base_rate
    )

    evidence_schema = (
        "evidence array<struct<doc_id: long, toxic: boolean, cosine: double>>"
    )
    scored = map_batches(
        vectors,
        model.judge,
        f"doc_id long, terms array<int>, score double, {evidence_schema}",
    )
    vocabulary_col = split(lit(" ".join(vocabulary)), " ")
    return scored.select(
        "doc_id",
        "score",
        expr("int(score >= 0.5) as predicted"),
        transform("terms", lambda term: vocabulary_col[term]).alias("terms"),
        "evidence",
    )
