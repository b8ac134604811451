"""Queries that run each corpus operator with production settings on a full table in a data directory."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, regexp_replace, sha2, trim

from repocensus.llm import (
    chat,
    corpus,
    embedding_dedup,
    exact_dedup,
    html_extraction,
    language,
    minhash_dedup,
    mixing,
    packing,
    substring_dedup,
    toxicity,
)

__all__ = [
    "chat_examples",
    "document_languages",
    "embedding_duplicates",
    "exact_duplicates",
    "near_duplicates",
    "packed_sequences",
    "page_texts",
    "repeated_passages",
    "source_mix",
    "toxicity_scores",
]

SOURCE_WEIGHTS = (3, 1, 2)
SEQUENCE_TOKENS = 2048


def get_reference_queries() -> dict[str, str]:
    """Return brute-force DuckDB SQL for a subset of the jobs, keyed by name, to cross-check results on small tables."""
    sql_files = files(__package__).joinpath("sql").iterdir()
    return {
        sql_file.name.removesuffix(".sql"): sql_file.read_text(encoding="utf-8")
        for sql_file in sql_files
    }


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a neural network trained without the 25% ``held_out`` split."""
    docs = corpus.read(spark, data_dir, "documents")
    held_out = corpus.in_fold(4, 2)
    predictions = language.identify_languages(
        docs, language.train_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with a cosine similarity of at least 0.95, keeping the smallest id in each component."""
    return embedding_dedup.near_duplicate_vectors(
        corpus.read(spark, data_dir, "embeddings", spread=False), 0.95
    )


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation once per participant, with its mask as JSON and its total and trained token counts."""
    rendered = chat.rotate_perspectives(
        corpus.read(spark, data_dir, "conversations", spread=False)
    )
    return chat.with_token_masks(rendered).selectExpr(
        *rendered.drop("mask").columns,
        "to_json(mask) as mask",
        "size(input_ids) as n_tokens",
        "size(array_remove(loss_mask, false)) as n_trained_tokens",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, and hash the remaining words."""
    deduplicated = substring_dedup.remove_repeated_passages(
        corpus.read(spark, data_dir, "documents"), 50
    )
    normalized_text = trim(regexp_replace("text", r"[\x09-\x0D]\s*+| \s++", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring ASCII case, and keep the largest id in each group."""
    return exact_dedup.exact_duplicates(corpus.read(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into as few 2,048-token sequences as possible."""
    return packing.pack_documents(
        corpus.read(spark, data_dir, "documents"), SEQUENCE_TOKENS, keep_ids=False
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return html_extraction.extract_main_text(corpus.read(spark, data_dir, "pages"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with Jaccard similarity >= 0.8 on four-word shingles, keeping each component's smallest id."""
    return minhash_dedup.near_duplicates(
        corpus.read(spark, data_dir, "documents"), shingle_words=4, threshold=0.8
    )


def build_production_mix(docs: DataFrame) -> mixing.Mix:
    """Build a mix with a budget of 1.5x the corpus word count, at most two epochs, and cyclic source weights 3, 1, 2."""
    return mixing.mix_sources(
        docs,
        mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        budget_ratio=1.5,
        max_epochs=2,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the production mix samples from each document."""
    return build_production_mix(corpus.read(spark, data_dir, "documents")).documents


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity without using labels from the 20% ``held_out`` split."""
    labels = corpus.read(spark, data_dir, "labels", spread=False)
    held_out = corpus.in_fold(5, 0)
    scored = toxicity.score_toxicity(
        corpus.read(spark, data_dir, "documents"), labels.filter(~held_out)
    )
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        "predicted",
        expr("get(evidence, 0).doc_id as nearest_example"),
        expr("get(evidence, 0).cosine as nearest_cosine"),
    )
