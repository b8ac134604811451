"""Parse and compare release versions and the version ranges used in manifests and advisories.

Only plain versions (``major.minor.patch``) are compared, as arrays of three integers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    lit,
    regexp_extract,
    split,
    startswith,
    substring_index,
    when,
)

from repocensus.functions.expressions import ColumnOrName
from repocensus.functions.text import matches

_VERSION_PART_PATTERN = r"(?:0|[1-9]\d{0,8})"
_PLAIN_VERSION_PATTERN = (
    rf"{_VERSION_PART_PATTERN}\.{_VERSION_PART_PATTERN}\.{_VERSION_PART_PATTERN}"
)
_ANY_VERSION_SPECS = ("*", "latest", "")


def is_plain_version(version: ColumnOrName) -> Column:
    return matches(version, _PLAIN_VERSION_PATTERN)


def version_numbers(version: ColumnOrName) -> Column:
    """Parse a plain version into ``[major, minor, patch]``. Return null for any other input."""
    return when(is_plain_version(version), split(version, r"\.").try_cast("array<int>"))


def version_text(parts: Column) -> Column:
    return array_join(parts.cast("array<string>"), ".")


def release_lines(version: ColumnOrName) -> Column:
    """Return a plain version's release lines: '' (any), '1' and '1.2' for 1.2.3. Each 0.0.x is also its own line."""
    lines = array(*(substring_index(version, ".", depth) for depth in range(4)))
    return F.slice(lines, 1, when(startswith(version, lit("0.0.")), 4).otherwise(3))


def enclosing_line(lower: Column, upper: Column) -> Column:
    """Return the narrowest release line containing both bounds of a range, or '' if either is null."""
    common_prefixes = (
        when(
            F.slice(lower, 1, depth) == F.slice(upper, 1, depth),
            version_text(F.slice(lower, 1, depth)),
        )
        for depth in (2, 1)
    )
    return coalesce(*common_prefixes, lit(""))


def spec_line(spec: Column) -> Column:
    """Return the release line whose highest version the spec resolves to, or null for other kinds of spec.

    '~' pins the major and minor versions. '^' pins everything up to and including the first non-zero part.
    """
    return (
        when(spec.isin(*_ANY_VERSION_SPECS), "")
        .when(
            matches(spec, f"~{_PLAIN_VERSION_PATTERN}"),
            regexp_extract(spec, r"\d+\.\d+", 0),
        )
        .when(
            matches(spec, rf"\^{_PLAIN_VERSION_PATTERN}"),
            regexp_extract(spec, r"(?:0\.){0,2}\d+", 0),
        )
    )


def spec_minimum(spec: Column) -> Column:
    """Return the minimum ``[major, minor, patch]`` that satisfies a '~' or '^' range, or null for other specs."""
    return version_numbers(regexp_extract(spec, r"\A[~^](.*)", 1))


def in_range(version: Column, lower: Column, upper: Column) -> Column:
    """Return whether ``lower <= version < upper``, treating a null bound as unbounded."""
    return (lower.isNull() | (version >= lower)) & (upper.isNull() | (version < upper))


def classify_upgrade(current: Column, target: Column) -> Column:
    """Classify an upgrade between parsed versions as 'major', 'minor' or 'patch', or 'none' if the target is null."""
    return (
        when(target.isNull(), "none")
        .when(current[0] != target[0], "major")
        .when(current[1] != target[1], "minor")
        .otherwise("patch")
    )
