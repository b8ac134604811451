"""Extract repository ZIP archives in memory on the executors.

Each archive is verified and extracted in one pass by the task that reads it, so its bytes are never shuffled.
"""

from __future__ import annotations

import codecs
import hashlib
import io
import zipfile
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from repocensus.operators.ordering import latest
from repocensus.operators.skew import join_hot_keys
from repocensus.workers import map_batches
from repocensus.workspace import materialize

ARCHIVE_ORDER = ("fetched_at", "archive_id")
ANY_SUFFIX = ("",)
# Columns that a ``digest`` transform must preserve. Only the archive-level status row has a non-null verdict.
ARCHIVE_TREE_KEYS = ("archive_id", "repo", "verdict")
MAX_TEXT_BYTES = 256 * 1024 * 1024

_FILES_DDL = """archive_id bigint, repo string, path string, size_bytes bigint, content_sha256 string, status string,
                content string, problem string"""
_FILE_TYPE = pa.struct(
    {
        "archive_id": pa.int64(),
        "repo": pa.string(),
        "path": pa.string(),
        "size_bytes": pa.int64(),
        **dict.fromkeys(
            ["content_sha256", "status", "content", "problem"], pa.string()
        ),
    }
)
_CHUNK_BYTES = 1024 * 1024
_BATCH_BYTES = 1024 * 1024
_BATCH_ROWS = 2_000
# Maximum amount of text to buffer until the whole archive has been verified.
_MAX_BUFFERED_BYTES = 128 * 1024 * 1024
_FILTER_WORDS = 1 << 20


class _FileEntry(NamedTuple):
    path: str
    size_bytes: int | None = None
    content_sha256: str | None = None
    status: str = "skipped"
    content: str | None = None
    problem: str | None = None


def _iter_chunks(archive: zipfile.ZipFile, member: zipfile.ZipInfo) -> Iterator[bytes]:
    """Yield a member's bytes in chunks. The checksum is verified at the end of the stream."""
    with archive.open(member) as stream:
        yield from iter(lambda: stream.read(_CHUNK_BYTES), b"")


def _read_verified_size(archive: zipfile.ZipFile, member: zipfile.ZipInfo) -> int:
    return sum(map(len, _iter_chunks(archive, member)))


def _read_file(
    archive: zipfile.ZipFile, path: str, member: zipfile.ZipInfo
) -> _FileEntry:
    """Stream a member to get its size, hash and type, retaining content only for text within ``MAX_TEXT_BYTES``."""
    hasher = hashlib.sha256()
    size = 0
    text_chunks = []
    is_text = True
    decoder = codecs.getincrementaldecoder("utf-8")()
    within_limit = member.file_size <= MAX_TEXT_BYTES
    for chunk in _iter_chunks(archive, member):
        hasher.update(chunk)
        size += len(chunk)
        try:
            decoded = decoder.decode(chunk) if is_text else ""
        except UnicodeDecodeError:
            is_text = False
        if is_text and within_limit:
            text_chunks.append(decoded)
    undecoded_bytes, _ = decoder.getstate()
    if not is_text or undecoded_bytes:
        return _FileEntry(path, size, hasher.hexdigest(), "binary")
    if not within_limit:
        return _FileEntry(
            path,
            size,
            hasher.hexdigest(),
            "text",
            problem="too much text for one value",
        )
    return _FileEntry(path, size, hasher.hexdigest(), "text", "".join(text_chunks))


def _iter_files(
    content: bytes | None, suffixes: tuple[str, ...]
) -> Iterator[_FileEntry]:
    """Yield an archive status row, then each file under the first top-level directory, using the last entry per name."""
    buffered = [_FileEntry("", status="readable")]
    deferred = []
    remaining_capacity = _MAX_BUFFERED_BYTES
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        last_member_by_name = {member.filename: member for member in archive.infolist()}
        root = next(
            (
                name[: name.index("/") + 1]
                for name in last_member_by_name
                if "/" in name
            ),
            "",
        )
        for member in archive.infolist():
            name, path = member.filename, member.filename.removeprefix(root)
            if (
                last_member_by_name[name] is not member
                or not name.startswith(root)
                or name.endswith("/")
            ):
                _read_verified_size(archive, member)
            elif not name.endswith(suffixes):
                buffered.append(_FileEntry(path, _read_verified_size(archive, member)))
            else:
                file = _read_file(archive, path, member)
                remaining_capacity -= len(file.content or "")
                if file.content and remaining_capacity < 0:
                    deferred.append((path, member))
                else:
                    buffered.append(file)
    except MemoryError:
        raise
    except Exception as error:
        # Corrupt archives can raise decompressor-specific exceptions as well as BadZipFile.
        yield _FileEntry(
            "",
            status="unreadable",
            problem=f"{type(error).__name__}: {error}" if content else "no content",
        )
        return
    yield from buffered
    yield from (_read_file(archive, *entry) for entry in deferred)


class _IdFilter(NamedTuple):
    """Single-hash Bloom filter for archive IDs. May give false positives; uses at most 16 MB for any number of IDs."""

    words: np.ndarray
    masks: np.ndarray

    @classmethod
    def of(cls, archive_ids: DataFrame) -> _IdFilter:
        bits = archive_ids.selectExpr(
            f"pmod(xxhash64(archive_id), {64 * _FILTER_WORDS}) as bit"
        )
        words = bits.groupBy(expr("bit div 64 as word")).agg(
            expr("bit_or(shiftleft(1L, int(bit % 64)))")
        )
        return cls(*(column.to_numpy() for column in words.toArrow().sort_by("word")))

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        word, bit = np.divmod(hashes % (64 * _FILTER_WORDS), 64)
        index = np.searchsorted(self.words[:-1], word)
        return (self.words[index] == word) & (self.masks[index] >> bit & 1 == 1)


class ComputedColumn(NamedTuple):
    """A column computed per file batch during extraction, which avoids a second Python worker per task."""

    name: str
    ddl: str
    compute: Callable[[pa.RecordBatch], pa.Array]


def _unpack(
    archives: DataFrame,
    suffixes: tuple[str, ...],
    id_filter: _IdFilter | None = None,
    computed_columns: tuple[ComputedColumn, ...] = (),
) -> DataFrame:
    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        files = pa.RecordBatch.from_struct_array(pa.array(rows, _FILE_TYPE))
        for column in computed_columns:
            files = files.append_column(column.name, column.compute(files))
        return files

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, content_size = [], 0
        for batch in batches:
            batch = (
                batch.filter(id_filter.passes(batch["id_hash"].to_numpy()))
                if id_filter
                else batch
            )
            for row in zip(*batch.columns):
                archive_id, repo, content, _ = (value.as_py() for value in row)
                for file in _iter_files(content, suffixes):
                    rows.append((archive_id, repo, *file))
                    content_size += len(file.content or "")
                    if content_size >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                        yield to_record_batch(rows)
                        rows, content_size = [], 0
        yield to_record_batch(rows)

    input_df = archives.selectExpr(
        "archive_id", "repo", "content", "xxhash64(archive_id) as id_hash"
    )
    if id_filter and not len(id_filter.words):
        input_df = input_df.limit(0)
    schema = ", ".join(
        [_FILES_DDL, *(f"{column.name} {column.ddl}" for column in computed_columns)]
    )
    return map_batches(input_df, unpack_batches, schema)


def unpack(archives: DataFrame, suffixes: tuple[str, ...] = ANY_SUFFIX) -> DataFrame:
    """Return one row per file, with ``status`` 'text' or 'binary', and one 'unreadable' row per corrupt archive.

    ``content`` is the file's text. It is null for non-UTF-8 files and for text exceeding ``MAX_TEXT_BYTES``, which
    also sets ``problem``. Files matching none of the ``suffixes`` are only verified, and are marked 'skipped'.
    """
    return _unpack(archives, suffixes).filter("status != 'readable'")


class ArchiveReadResult(NamedTuple):
    tried: DataFrame
    """The listed archives that were opened, with ``problem`` set for unreadable ones."""
    chosen: DataFrame
    """The listed archives whose files are included in ``files``."""
    files: DataFrame
    """The output of the ``digest`` transform for the chosen archives."""


class ArchiveReader(NamedTuple):
    """Reads the subset of ``archives`` specified by a listing of ``repo``, ``fetched_at`` and ``archive_id``.

    Joining directly to the listing could shuffle the archive bytes. Instead, a bounded Bloom filter skips unlisted
    archives, ``digest`` reduces each file in the task that extracts it, and only that output is persisted and joined.
    """

    archives: DataFrame
    digest: Callable[[DataFrame], DataFrame]
    suffixes: tuple[str, ...] = ANY_SUFFIX
    keep: Callable[[DataFrame], DataFrame] = materialize
    added: tuple[ComputedColumn, ...] = ()

    def read_all(self, listing: DataFrame) -> ArchiveReadResult:
        verdict = expr(
            "case status when 'readable' then '' when 'unreadable' then problem end"
        )
        files = _unpack(
            self.archives, self.suffixes, _IdFilter.of(listing), self.added
        ).withColumn("verdict", verdict)
        computed_names = (column.name for column in self.added)
        results = self.keep(
            self.digest(
                files.select(
                    *ARCHIVE_TREE_KEYS, "path", "size_bytes", "content", *computed_names
                )
            )
        )
        archive_statuses = results.filter("verdict is not null").selectExpr(
            "archive_id", "nullif(verdict, '') as problem"
        )
        attempted = self.keep(listing.join(archive_statuses, "archive_id"))
        selected = attempted.filter("problem is null").drop("problem")
        return ArchiveReadResult(
            attempted,
            selected,
            _filter_files_by_archive(
                selected, results.filter("verdict is null").drop("verdict")
            ),
        )

    def read_newest(self, listing: DataFrame) -> ArchiveReadResult:
        """Read each repository's latest readable archive, opening older ones only if the latest is unreadable."""
        latest_result = self.read_all(latest(listing, ["repo"], ARCHIVE_ORDER))
        failed = latest_result.tried.filter("problem is not null").selectExpr(
            "repo", "archive_id as failed_id"
        )
        fallback_listing = (
            join_hot_keys(listing, failed, ["repo"])
            .filter("archive_id != failed_id")
            .drop("failed_id")
        )
        if fallback_listing.isEmpty():
            return latest_result
        fallback_result = self.read_all(fallback_listing)
        selected = latest(fallback_result.chosen, ["repo"], ARCHIVE_ORDER)
        fallback_result = ArchiveReadResult(
            fallback_result.tried,
            selected,
            _filter_files_by_archive(selected, fallback_result.files),
        )
        return ArchiveReadResult(
            *map(DataFrame.unionByName, latest_result, fallback_result)
        )


def _filter_files_by_archive(
    selected_archives: DataFrame, files: DataFrame
) -> DataFrame:
    return join_hot_keys(files, selected_archives, ["archive_id"], "left_semi")
