"""Read and write BI export bundles, which consist of ``tables`` and an ``index`` that describes them."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import partial, reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    count_distinct,
    create_map,
    expr,
    format_string,
    left,
    lit,
    md5,
    regexp_replace,
    right,
    struct,
    transform,
    when,
    zip_with,
)

from repocensus.functions import csv_text, json_text
from repocensus.functions.numbers import finite_or_null
from repocensus.functions.text import matches
from repocensus.sources import result_files, sinks
from repocensus.storage import literal, mounted_path
from repocensus.workers import Batches, map_batches
from repocensus.workspace import run_concurrently

SOURCE_DESCRIPTION = "A result table as reported, with tidied headers and numbers."
DERIVED_DESCRIPTIONS = {
    "cves_exploded": "One row per repository and advisory; a repository without any has one empty row.",
    "vuln_by_repo": "Dependencies, vulnerable dependencies and their ratio, most vulnerable first.",
    "top_vulnerable": "The leading rows of vuln_by_repo.",
}


def _description_column(derived_descriptions: Mapping[str, str]) -> Column:
    description_map = create_map(
        *(lit(text) for entry in derived_descriptions.items() for text in entry)
    )
    description = when(
        col("origin") == "derived", description_map[col("table_name")]
    ).otherwise(SOURCE_DESCRIPTION)
    return description.alias("description")


def table_location(out_dir: str, name: str) -> str:
    return f"{out_dir}/tables/{name}"


def write_bundle(
    sources: Mapping[str, DataFrame],
    derived: Mapping[str, DataFrame],
    out_dir: str,
    file_format: str = "parquet",
    descriptions: Mapping[str, str] = DERIVED_DESCRIPTIONS,
) -> DataFrame:
    """Write a few tables of any size and return the index. A derived table overrides a source with the same name.

    The index holds row counts and distinct repository counts, computed by reading back the written files.
    """
    if file_format not in sinks.WRITERS:
        raise ValueError(
            f"A bundle is written as {' or '.join(sinks.WRITERS)}, not as {file_format}"
        )
    tables = {**sources, **derived}
    spark = next(iter(tables.values())).sparkSession

    def export_table(name: str, df: DataFrame) -> DataFrame:
        # Add a placeholder row so that empty tables still appear in the index.
        index_rows = spark.range(1, numPartitions=1).selectExpr(
            "string(null) as repo", "0 as rows"
        )
        if df.columns:
            written = sinks.WRITERS[file_format](df, table_location(out_dir, name))
            index_rows = index_rows.union(
                written.selectExpr(
                    "string(repo)" if "repo" in df.columns else "null", "1"
                )
            )
        origin = "derived" if name in derived else "source"
        return index_rows.withColumns({"table_name": lit(name), "origin": lit(origin)})

    index = (
        reduce(
            DataFrame.union,
            run_concurrently(
                spark, *(partial(export_table, *entry) for entry in tables.items())
            ),
        )
        .groupBy("table_name", "origin")
        .agg(F.sum("rows").alias("row_count"), count_distinct("repo").alias("repos"))
        .select("*", _description_column(descriptions))
    )
    return sinks.write_table(index, f"{out_dir}/index")


def _sanitize_file_name(name: str) -> Column:
    """Build a portable file name. Names that are unsafe or contain uppercase get a hash suffix to avoid collisions."""
    sanitized = regexp_replace(right(name, lit(60)), r"[^\w.-]", "_")
    hashed = concat(sanitized, lit("~"), left(md5(name), lit(16)))
    return when(matches(name, r"[a-z\d][a-z\d_.-]{0,59}"), col(name)).otherwise(hashed)


def _create_files(root: str, batches: Batches) -> Batches:
    """Write each row's text using Spark's partition layout, and pass through rows with a null bundle.

    Files are written atomically under fixed names, so task retries are idempotent.
    """
    for batch in batches:
        for bundle, table, text in zip(*batch.columns):
            if bundle.is_valid:
                partition_dir = Path(
                    root, f"bundle={bundle.as_py()}", f"table={table.as_py()}"
                )
                partition_dir.mkdir(parents=True, exist_ok=True)
                temp_path = partition_dir / f".{uuid.uuid4().hex}"
                with temp_path.open("wb") as file:
                    file.writelines([text.as_buffer() or b"", b"\n"])
                temp_path.replace(partition_dir / "part-00000.txt")
        yield batch.filter(batch["bundle"].is_null())


def _write_csv_files(tables: DataFrame, path: str) -> None:
    def to_csv_line(cells: Column) -> Column:
        return csv_text.join_fields(
            zip_with("columns", cells, lambda _, cell: json_text.as_text(cell))
        )

    lines = concat(
        array(csv_text.join_fields(col("columns"))), transform("records", to_csv_line)
    )
    spark = tables.sparkSession
    files = tables.select(
        _sanitize_file_name("folder"),
        _sanitize_file_name("table_name"),
        array_join(lines, "\n"),
    )
    # File creation is the bottleneck, so repartition across all cores regardless of data size.
    files = files.toDF("bundle", "table", "text").repartition(
        spark.sparkContext.defaultParallelism
    )
    if root := mounted_path(spark, path):
        # On mounted paths, Hadoop may spawn a process per file and directory, and the driver moves them serially.
        # Write directly instead. Spark's writer still clears old output before the tasks run and marks success.
        files = map_batches(
            files,
            partial(_create_files, root),
            "bundle string, table string, text string",
        )
    writer = files.write.partitionBy("bundle", "table")
    writer.option("partitionOverwriteMode", "static").mode("overwrite").text(path)


def _write_cells(tables: DataFrame, path: str) -> None:
    cell = col("cell")
    number = finite_or_null(
        when(json_text.json_type(cell) == "number", cell.cast("double"))
    )
    cells = result_files.cells(tables, "folder", "table_name")
    sinks.write_table(
        cells.withColumns({"value": json_text.as_text(cell), "number": number}).drop(
            "cell"
        ),
        path,
    )


def write_folder_bundles(
    tables: DataFrame, out_dir: str, file_format: str
) -> DataFrame:
    """Write bundles for any number of folders in one job and return their index.

    ``tables`` is the output of ``results_folders.build_bundle_tables``. With 'csv', each table is written to its own
    file, with its ``location`` recorded in the stored index. With 'parquet', all tables share one long-format dataset
    of cells, where ``folder`` and ``table_name`` identify a table. This avoids millions of small files; use
    ``read_bundled_table`` to read a table back with its original columns.
    """
    writers = {"csv": _write_csv_files, "parquet": _write_cells}
    if file_format not in writers:
        raise ValueError(
            f"Bundles of many folders are written as {' or '.join(writers)}, not as {file_format}"
        )
    location = lit("tables")
    if file_format == "csv":
        location = format_string(
            "tables/bundle=%s/table=%s",
            _sanitize_file_name("folder"),
            _sanitize_file_name("table_name"),
        )

    index = tables.select(
        "folder",
        "table_name",
        "origin",
        "row_count",
        _description_column(DERIVED_DESCRIPTIONS),
        location.alias("location"),
    )
    writers[file_format](tables, f"{out_dir}/tables")
    stored_index = sinks.write_table(index, f"{out_dir}/index")
    return stored_index.drop("location")


def read_bundled_table(
    spark: SparkSession, out_dir: str, folder: str, table_name: str
) -> DataFrame:
    """Read one table from the 'parquet' bundles, preserving order. All-numeric columns are returned as doubles."""
    cells = spark.read.parquet(literal(f"{out_dir}/tables"))
    cells = cells.filter((col("folder") == folder) & (col("table_name") == table_name))
    value_col_expr = expr("if(count(number) = count(value), 'number', 'value')")
    header = (
        cells.filter("column_no is not null")
        .groupBy("column_no", "column_name")
        .agg(value_col_expr)
    )
    columns = [
        expr(f"max({value_col}) filter (where column_no = {column_no})").alias(name)
        for column_no, name, value_col in sorted(header.collect())
    ]
    records = (
        cells.filter("row_no is not null")
        .groupBy("row_no")
        .agg(struct(*columns).alias("record"))
    )
    return records.orderBy("row_no").select("record.*")
