"""Main content extraction from web pages using per-host consensus.

Scoring a single page is unreliable: a short article may appear next to a long unmarked promotion. Pages on the same
host share templates, so each page votes for the path of its highest-scoring container. Spark aggregates the votes
per host, then reparses each page to extract text at its host's top paths. Only votes are shuffled, after map-side
aggregation. Pages are shuffled only if there are too many hosts to broadcast, in a join that splits skewed hosts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
)

from repocensus.llm.html_outline import Outline
from repocensus.operators.ordering import top_n_per_group
from repocensus.operators.skew import broadcast_if_small
from repocensus.workers import map_batches
from repocensus.workspace import materialize

_HOST_PATTERN = (
    r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:\s]*)"
)
_PAGES_PER_BATCH = 256


def _with_host(pages: DataFrame) -> DataFrame:
    url = col("url").cast("string")
    html = col("html").cast("string")
    host = nullif(regexp_extract(lower(url), _HOST_PATTERN, 1), lit(""))
    return pages.filter("page_id is not null").select(
        col("page_id").cast("long"),
        url,
        host.alias("host"),
        coalesce(html, lit("")).alias("html"),
    )


def _emit_path_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        best_containers = (Outline(html.as_py()).best() for html in batch["html"])
        paths = [
            container.path if container.score else None for container in best_containers
        ]
        yield pa.record_batch(
            {"host": batch["host"], "path": pa.array(paths, pa.string())}
        )


def select_host_paths(
    pages: DataFrame, *, min_votes: int = 2, min_share: float = 0.2
) -> DataFrame:
    """Return the ``paths`` that meet both vote thresholds per ``host``, ordered by descending votes, then path."""
    host_pages = _with_host(pages).filter("host is not null").select("host", "html")
    votes = map_batches(
        host_pages, _emit_path_votes, "host string, path string"
    ).filter("path is not null")
    votes = materialize(votes.groupBy("host", "path").agg(count("*").alias("votes")))
    top_paths = top_n_per_group(
        votes, ["host"], [desc("votes"), "path"], int(1 / min_share)
    )
    thresholds = votes.groupBy("host").agg(
        greatest(F.sum("votes") * min_share, lit(min_votes)).alias("needed")
    )
    selected_paths = top_paths.join(thresholds, "host").filter("votes >= needed")
    return selected_paths.groupBy("host").agg(
        expr("sort_array(collect_list(struct(rank, path))).path as paths")
    )


def _extract_page(html: str, host_paths: Sequence[str]) -> tuple[str, str, bool]:
    outline = Outline(html)
    best_path = outline.best().path
    for path in host_paths:
        text = outline.text_at(path)
        # An empty container is a valid result, unless the page's content matches another of the host's templates.
        if text or (text == "" and best_path not in host_paths):
            return text, path, True
    return outline.text_at(best_path), best_path, False


def _extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _PAGES_PER_BATCH):
            pages = batch.slice(start, _PAGES_PER_BATCH)
            results = (
                _extract_page(html.as_py(), paths.as_py() or ())
                for html, paths in zip(pages["html"], pages["paths"])
            )
            yield pa.record_batch(
                [pages["page_id"], pages["url"], *map(pa.array, zip(*results))],
                ["page_id", "url", "text", "path", "by_consensus"],
            )


def extract_main_text(
    pages: DataFrame, *, min_votes: int = 2, min_share: float = 0.2
) -> DataFrame:
    """Extract the main text from each (``page_id``, ``url``, ``html``) row, with one line per text block.

    Returns ``page_id``, ``url``, ``text``, ``n_chars``, the extraction ``path`` and whether it was chosen
    ``by_consensus``. A page with no host, or matching none of its host's paths, falls back to its own best path.
    Null or empty HTML yields empty text. Pages are parsed in full regardless of length or depth. Duplicate input
    rows are preserved, and each contributes a vote.
    """
    host_paths = broadcast_if_small(
        materialize(select_host_paths(pages, min_votes=min_votes, min_share=min_share))
    )
    with_paths = _with_host(pages).join(host_paths, "host", "left").drop("host")
    extracted = map_batches(
        with_paths,
        _extract_batches,
        "page_id long, url string, text string, path string, by_consensus boolean",
    )
    return extracted.selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) as n_chars",
        "path",
        "by_consensus",
    )
