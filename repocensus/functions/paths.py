"""Parse and classify file paths. Paths are relative, '/'-separated and case-sensitive."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    regexp_extract,
    split,
    transform,
    when,
)

MANIFEST_NAME = "package.json"

# Folder names that identify each code area. The first matching area takes precedence.
AREA_FOLDERS = {
    "vendored": ("node_modules",),
    "tests": ("test", "tests", "__tests__"),
    "examples": ("examples",),
}
DEFAULT_AREA = "core"


def has_extension(path: Column, extensions: Iterable[str]) -> Column:
    return reduce(
        operator.or_, (path.endswith(extension) for extension in extensions), lit(False)
    )


def is_manifest(path: Column) -> Column:
    return (path == MANIFEST_NAME) | path.endswith(f"/{MANIFEST_NAME}")


def parent_folder(path: Column) -> Column:
    """Return the parent folder, or '' for a top-level path."""
    return regexp_extract(path, r"(?s)\A(.*)/", 1)


def folder_and_ancestors(folder: Column) -> Column:
    """Return the folder and its ancestors, e.g. ['a', 'a/b', 'a/b/c'] for 'a/b/c'."""
    segments = split(folder, "/")
    return transform(
        segments, lambda _, index: array_join(F.slice(segments, 1, index + 1), "/")
    )


def is_within(path: Column, folder: Column) -> Column:
    """Check whether the path is under the folder. A null folder matches every path."""
    return folder.isNull() | path.startswith(concat(folder, lit("/")))


def code_area(path: Column) -> Column:
    """Classify a file by its path as core, vendored, test or example code."""
    areas = (
        when(path.rlike(rf"(?:\A|/)(?:{'|'.join(names)})/"), area)
        for area, names in AREA_FOLDERS.items()
    )
    return coalesce(*areas, lit(DEFAULT_AREA))
