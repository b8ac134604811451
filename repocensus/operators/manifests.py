"""Parse and validate package manifests and extract their declared dependencies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, create_map, explode, inline, lit

from repocensus.functions import json_text, paths

# Maps each dependency kind to the manifest section that declares it.
DEPENDENCY_SECTIONS = {"runtime": "dependencies", "dev": "devDependencies"}


def parse_manifest(content: Column) -> Column:
    """The dependency sections of a manifest, or null unless it is one strict JSON object."""
    return json_text.parse_strict_object(content, DEPENDENCY_SECTIONS.values())


def dependency_count(manifest: Column, kind: str) -> Column:
    return json_text.member_count(manifest[DEPENDENCY_SECTIONS[kind]])


def filter_manifest_files(files: DataFrame) -> DataFrame:
    """Return manifest files at any depth, including those of vendored libraries."""
    return files.filter(paths.is_manifest(col("path")))


def parse_manifests(files: DataFrame, tree: Sequence[str] = ("repo",)) -> DataFrame:
    """Return each parsed ``manifest``, deduplicated by the ``tree`` key columns and ``path``."""
    parsed = filter_manifest_files(files).select(
        *tree, "path", parse_manifest(col("content")).alias("manifest")
    )
    return parsed.dropDuplicates([*tree, "path"])


def invalid_manifests(manifests: DataFrame) -> DataFrame:
    return manifests.filter("manifest is null").drop("manifest")


def with_dependency_counts(manifests: DataFrame) -> DataFrame:
    manifest = col("manifest")
    summary_columns = {
        "valid": manifest.isNotNull(),
        "dependencies": dependency_count(manifest, "runtime"),
        "dev_dependencies": dependency_count(manifest, "dev"),
    }
    return manifests.withColumns(summary_columns).drop("manifest")


def extract_declared_dependencies(manifests: DataFrame) -> DataFrame:
    """Return one row per manifest, ``kind`` and ``package``, with the version ``spec`` if it is a string."""
    keys = [name for name in manifests.columns if name != "manifest"]
    sections = create_map(
        *(
            part
            for kind, name in DEPENDENCY_SECTIONS.items()
            for part in (lit(kind), f"manifest.{name}")
        )
    )
    return (
        manifests.select(*keys, explode(sections).alias("kind", "section"))
        .select(
            *keys,
            "kind",
            inline(json_text.parse_entries(col("section"))).alias("package", "spec"),
        )
        .withColumn("spec", json_text.as_string(col("spec")))
    )
