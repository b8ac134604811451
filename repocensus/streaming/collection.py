"""Streaming ingestion of search responses and repository archives."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from repocensus.operators import catalog
from repocensus.operators.catalog import DEFAULT_LANGUAGE, DEFAULT_LIMIT, ITEM_ORDER
from repocensus.operators.ordering import descending_sort_key, rank_top_n
from repocensus.plans.downloads import (
    aggregate_archive_metrics,
    create_metrics_reader,
    get_summary_table,
)
from repocensus.sources import archives, search_responses
from repocensus.sources.keyed_table import KeyedTable
from repocensus.sources.tables import read_table, stream_table
from repocensus.streaming.runner import AVAILABLE_NOW, Pace, quarantine, run
from repocensus.workspace import cached, resolve_output_folder

__all__ = ["stream_repo_metrics", "stream_star_leaderboard"]


def stream_repo_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``live_summary``: metrics from each repository's latest readable archive. Older ones are skipped."""
    table = get_summary_table(
        spark, resolve_output_folder(spark, out_dir), "live_summary"
    )

    def process_batch(archives_df: DataFrame, batch_id: int) -> None:
        repos_df = catalog.select_popularity(
            read_table(spark, data_dir, "repo_catalog")
        )
        with ExitStack() as stack:
            reader = create_metrics_reader(archives_df)._replace(
                keep=lambda df: stack.enter_context(cached(df))
            )
            listing_df = reader.keep(
                archives_df.select("repo", *archives.ARCHIVE_ORDER)
            )
            read_result = reader.read_newest(
                table.newer_than_stored(listing_df, archives.ARCHIVE_ORDER)
            )
            quarantine(
                read_result.tried.filter("problem is not null"), table.path, batch_id
            )
            table.replace(
                aggregate_archive_metrics(read_result).join(repos_df, "repo", "left")
            )

    run(
        stream_table(spark, data_dir, "repo_archives", trigger.files_per_batch),
        process_batch,
        table.path,
        trigger,
    )
    return table.read()


def stream_star_leaderboard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
    language: str = DEFAULT_LANGUAGE,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Maintain ``leaderboard``: a language's most-starred repositories, using the latest search result for each.

    A ranked repository can lose stars or change language, so ``repo_states`` tracks all repositories for re-ranking.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    base_schema = "name string, stars bigint, forks bigint, fetched_at timestamp"
    state_schema = f"{base_schema}, language string, response_id bigint, position int"
    repo_states = KeyedTable(
        spark, f"{output_dir}/repo_states", state_schema, ("name",)
    )
    leaderboard = KeyedTable(
        spark, f"{output_dir}/leaderboard", f"rank int, {base_schema}", ("rank",)
    )

    def process_batch(responses_df: DataFrame, batch_id: int) -> None:
        with cached(search_responses.parse_responses(responses_df)) as parsed_df:
            quarantine(
                search_responses.get_rejections(parsed_df), leaderboard.path, batch_id
            )
            items_df = search_responses.get_accepted_items(parsed_df).select(
                "name", "stars", "forks", "language", *ITEM_ORDER
            )
            repo_states.upsert(catalog.get_latest_items(items_df), ITEM_ORDER)
        repos_df = catalog.filter_by_language(repo_states.read(), language).select(
            "name", "stars", "forks", "fetched_at"
        )
        leaderboard.overwrite(
            rank_top_n(repos_df, struct(descending_sort_key("stars"), "name"), limit)
        )

    run(
        stream_table(
            spark, data_dir, "search_pages", trigger.files_per_batch, spread=True
        ),
        process_batch,
        leaderboard.path,
        trigger,
    )
    return leaderboard.read()
