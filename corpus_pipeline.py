"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. Its result is materialized as Parquet in the session's shared
directory and read back, so losing an executor recomputes at most part of one stage.

Every stage processes text of any length without truncation, treats null text as empty, drops rows with a null id and
returns empty output for empty input. Through the mixing stage, all columns are preserved regardless of name, and
rows that share an id are treated as one document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from repocensus.llm import corpus
from repocensus.llm.exact_dedup import exact_duplicates
from repocensus.llm.minhash_dedup import near_duplicates
from repocensus.llm.packing import pack_documents
from repocensus.llm.queries import SEQUENCE_TOKENS, build_production_mix
from repocensus.llm.toxicity import score_toxicity
from repocensus.workspace import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability of at least 0.5, based on the labelled documents in ``sf_dir``."""
    labels, labelled_docs = (
        corpus.read(spark, sf_dir, name, spread=False)
        for name in ("labels", "documents")
    )
    return corpus.take(
        docs,
        score_toxicity(docs, labels, labelled_docs=labelled_docs),
        col("predicted") == 0,
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest id. Empty texts are deduplicated too."""
    return corpus.take(docs, exact_duplicates(docs), col("kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each connected component of near-duplicates (80% overlap of five-word shingles).

    Documents with no words never match another document and are always kept.
    """
    return corpus.take(
        docs, near_duplicates(docs, shingle_words=5, threshold=0.8), col("kept")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the production mix, emitting zero, one or two rows per document with its original id.

    Documents with no words are never sampled. A null source is treated as a source of its own.
    """
    return corpus.take(docs, build_production_mix(docs).documents, col("copies"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all rows, including duplicates, into sequences. Return one row per document chunk."""
    return pack_documents(docs, SEQUENCE_TOKENS, keep_ids=False)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table of a data directory."""
    docs = corpus.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
