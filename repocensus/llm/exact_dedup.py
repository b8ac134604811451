"""Exact deduplication by content-defined chunking, using only built-in DataFrame functions.

Each text is split at content-defined boundaries. Every distinct chunk gets an identifier, and a document is
represented by its recipe: the list of its chunk identifiers. Two texts are equal if and only if their recipes are.

Full documents are never shuffled. Each task shuffles each distinct chunk once to check for hash collisions. After
that, only recipes are shuffled, at eight bytes per chunk.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sha2,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from repocensus.llm.corpus import select_texts
from repocensus.operators.skew import broadcast_if_small, join_hot_keys
from repocensus.workspace import materialize

# A phrase runs to the end of a sentence or line, capped at 256 characters. Concatenating the phrases restores the text.
_PHRASE_PATTERN = r"[^.\n]{1,256}+[.\n]?|[.\n]{1,256}+"
_MAX_PHRASES_PER_CHUNK = 1024


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. ASCII text uses ``lower``, which is equivalent and much faster than ``translate``."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def with_chunks(docs: DataFrame, phrases_per_chunk: int = 16) -> DataFrame:
    """Return ``doc_id``, ``text`` and the text's content-defined ``chunks``.

    A chunk ends after each phrase whose hash is divisible by ``phrases_per_chunk``, so an edit changes only the
    chunk that contains it. An empty text has no chunks.
    """
    with_phrases = docs.select(
        "doc_id",
        "text",
        regexp_extract_all("text", lit(_PHRASE_PATTERN), 0).alias("phrases"),
    )
    ends = f"""
        filter(transform(phrases, (phrase, i) -> if(pmod(xxhash64(phrase), {phrases_per_chunk}) = 0
                                                    or (i + 1) % {_MAX_PHRASES_PER_CHUNK} = 0
                                                    or i + 1 = size(phrases), i + 1, 0)), stop -> stop > 0)"""
    start = "if(i = 0, 0, ends[i - 1])"
    chunks = f"transform(ends, (stop, i) -> concat_ws('', slice(phrases, {start} + 1, stop - {start})))"
    return with_phrases.selectExpr("*", f"{ends} as ends").selectExpr(
        "doc_id", "text", f"{chunks} as chunks"
    )


def _resolve_hash_collisions(chunks: DataFrame) -> DataFrame:
    """Assign ``variant`` numbers from 1 to colliding chunks, omitting the chunk that sorts first for each hash."""
    chunks_by_hash = (
        chunks.select("chunk_hash", "chunk")
        .groupBy("chunk_hash")
        .agg(collect_set("chunk").alias("found"))
    )
    collisions = chunks_by_hash.filter("size(found) > 1").select(
        "chunk_hash", posexplode(sort_array("found")).alias("variant", "chunk")
    )
    return collisions.filter("variant > 0")


def build_chunk_recipes(
    docs: DataFrame, *, phrases_per_chunk: int = 16, hash_bits: int = 64
) -> DataFrame:
    """Return ``doc_id``, ``text_sha256`` and ``recipe`` for each row.

    A chunk is identified by its hash plus a variant number that resolves hash collisions. Nearly all variants are
    0, so a recipe stores the hashes followed by only the nonzero variants and their positions. Reducing
    ``hash_bits`` causes more collisions, but never gives different texts the same recipe.
    """

    def hash_chunk(chunk: Column) -> Column:
        return shiftrightunsigned(xxhash64(chunk), 64 - hash_bits)

    chunked = with_chunks(docs, phrases_per_chunk).select(
        "doc_id", sha2("text", 256).alias("text_sha256"), "chunks"
    )
    # Use an outer explode: with an inner one, Spark would chunk each text again just to filter out empty arrays.
    chunks = chunked.select(
        "text_sha256", posexplode_outer("chunks").alias("place", "chunk")
    )
    chunks = chunks.withColumn("chunk_hash", hash_chunk(col("chunk")))

    variants = broadcast_if_small(materialize(_resolve_hash_collisions(chunks)))
    positions = chunks.join(variants, ["chunk_hash", "chunk"]).groupBy("text_sha256")
    positions = materialize(
        positions.agg(
            sort_array(collect_set(struct("place", "variant"))).alias("variants")
        )
    )

    hashes = chunked.select(
        "doc_id", "text_sha256", transform("chunks", hash_chunk).alias("hashes")
    )
    with_variants = hashes.join(broadcast_if_small(positions), "text_sha256", "left")
    return with_variants.select(
        "doc_id", "text_sha256", struct("hashes", "variants").alias("recipe")
    )


def exact_duplicates(
    docs: DataFrame,
    *,
    ignore_case: bool = True,
    phrases_per_chunk: int = 16,
    hash_bits: int = 64,
) -> DataFrame:
    """Group (``doc_id``, ``text``) rows by identical text and mark the largest id in each group as kept.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row. ``ignore_case``
    lowercases A-Z before comparison and hashing. Null and empty texts form one group, and texts of any length are
    compared in full. Duplicate input rows are preserved, and each counts towards ``group_size``.
    """
    docs = select_texts(docs)
    if ignore_case:
        docs = docs.withColumn("text", ascii_lower(col("text")))
    recipes = materialize(
        build_chunk_recipes(
            docs, phrases_per_chunk=phrases_per_chunk, hash_bits=hash_bits
        )
    )
    groups = recipes.groupBy("recipe").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    return join_hot_keys(recipes, groups, ["recipe"]).selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id = keep_id as kept", "text_sha256"
    )
