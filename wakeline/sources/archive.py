"""Read a folder of CSV files with different layouts as a single DataFrame of string columns."""

import csv
import logging
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from pathlib import PurePosixPath
from typing import Self
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    collect_set,
    explode,
    floor,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    url_decode,
    when,
)

from wakeline.functions.text import null_if_empty
from wakeline.operators.joins import lookup_join
from wakeline.schemas import RAW_COLUMNS, REQUIRED_FIELDS
from wakeline.sources.files import PARALLEL_REQUESTS, FileSystem, escape_glob_path
from wakeline.sources.scratch import create_scratch_folder
from wakeline.sources.tables import create_empty_table
from wakeline.sources.unlisted import read_unlisted_csv

logger = logging.getLogger(__name__)

# CSV header names that receivers use for each field, in order of preference.
HEADERS = {
    "timestamp_raw": ("# Timestamp", "Timestamp"),
    "mmsi": ("MMSI",),
    "latitude": ("Latitude",),
    "longitude": ("Longitude",),
    "nav_status": ("Navigational status",),
    "sog": ("SOG",),
    "cog": ("COG",),
    "heading": ("Heading",),
    "vessel_name": ("Name",),
    "ship_type": ("Ship type",),
}

# An alias file name is this prefix followed by the percent-encoded original path.
_ALIAS_PREFIX = "alias-of-"
# A continuation folder, named the same way, holds a restored file's remaining parts, each repeating the header.
_REST_PREFIX = "rest-of-"
PART_LINES = 2_000_000
_CSV_OPTIONS = {"header": "true", "escape": '"', "mode": "PERMISSIVE"}


def needs_alias(path: str) -> bool:
    """Return whether Spark's file sources would treat ``path`` as hidden, or Hadoop would fail on it."""
    return ":" in path or any(
        part.startswith(("_", ".")) or part.endswith("._COPYING_")
        for part in path.split("/")
    )


def get_readable_path(path: str) -> str:
    """Return ``path`` if Spark can read it, otherwise a readable alias."""
    return _ALIAS_PREFIX + quote(path, safe="") if needs_alias(path) else path


def path_named(name: str) -> str:
    """Resolve a name returned by :func:`get_readable_path` to its original path."""
    return (
        unquote(name.removeprefix(_ALIAS_PREFIX))
        if name.startswith(_ALIAS_PREFIX) and "/" not in name
        else name
    )


def _get_continuation_folder(path: str) -> str:
    return _REST_PREFIX + quote(path, safe="")


@dataclass(frozen=True)
class Layout:
    """The column layout of a CSV file, as ``(field, position)`` pairs for the fields it contains."""

    positions: tuple[tuple[str, int], ...]

    @classmethod
    def of_header(cls, header_line: str) -> Self:
        """Parse a header line. Matching is exact and case-sensitive; duplicate headers use the first occurrence."""
        headers = next(csv.reader([header_line]), [])
        matches = {
            field: [headers.index(h) for h in names if h in headers]
            for field, names in HEADERS.items()
        }
        return cls(
            tuple((field, indices[0]) for field, indices in matches.items() if indices)
        )

    @property
    def missing(self) -> list[str]:
        """Required fields missing from the file. The file can be read only if this is empty."""
        return [field for field in REQUIRED_FIELDS if field not in dict(self.positions)]


class CsvArchive:
    """Recursive reader for the ``*.csv`` files under ``root``, which are identified by their relative paths.

    No file name is treated as hidden. Files that Spark would not list, such as ``_resent/a.csv`` or ``T00:00.csv``,
    are read in place by a separate scan. A file must not end in ``.csv`` until it is fully written.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = FileSystem(spark, root)

    def stored_names(self) -> list[str]:
        """List all CSV file paths as stored, without resolving aliases."""
        return [
            name for name in self._files.files_under(self.root) if name.endswith(".csv")
        ]

    def file_paths(self) -> list[str]:
        """List all CSV file paths with aliases resolved."""
        return sorted(map(path_named, self.stored_names()))

    def layouts(self, file_paths: Iterable[str] | None = None) -> dict[str, Layout]:
        """Return the layout of each given file (default: all). Reads only header lines to avoid a full scan."""
        paths = self.file_paths() if file_paths is None else list(file_paths)
        with ThreadPoolExecutor(PARALLEL_REQUESTS) as pool:
            headers = pool.map(
                lambda path: self._files.first_line(
                    f"{self.root}/{self._stored_name(path)}"
                ),
                paths,
            )
            return dict(zip(paths, map(Layout.of_header, headers), strict=True))

    def read(self, layouts: dict[str, Layout] | None = None) -> DataFrame:
        """Read every non-blank data line as ``file_path`` plus raw string columns. Empty fields become null.

        Files with the same layout share one splittable scan. Files missing a required field are logged and
        skipped. ``layouts`` restricts the read to the given files.
        """
        by_layout = defaultdict(list)
        for path, layout in (self.layouts() if layouts is None else layouts).items():
            if layout.missing:
                logger.warning(
                    "Rejected %s: its header lacks %s", path, ", ".join(layout.missing)
                )
            else:
                by_layout[layout].append(path)
        if not by_layout:
            return create_empty_table(
                self.spark,
                ", ".join(f"{name} string" for name in ("file_path", *RAW_COLUMNS)),
            )
        return reduce(
            DataFrame.union,
            (self._scan(layout, paths) for layout, paths in by_layout.items()),
        )

    def _scan(self, layout: Layout, paths: Sequence[str]) -> DataFrame:
        positions = dict(layout.positions)
        schema = ", ".join(
            f"field_{index} string" for index in range(max(positions.values()) + 1)
        )
        continuation_folders = set(map(_get_continuation_folder, paths)).intersection(
            self._files.names_in(self.root)
        )
        stored_names = list(map(self._stored_name, paths))
        dfs = []
        if listed_names := [
            *(name for name in stored_names if not needs_alias(name)),
            *continuation_folders,
        ]:
            escaped_paths = [
                escape_glob_path(f"{self.root}/{name}") for name in listed_names
            ]
            listed_df = self.spark.read.csv(escaped_paths, schema, **_CSV_OPTIONS)
            dfs.append(listed_df.withColumn("file_path", self._file_path()))
        if unlisted_names := list(filter(needs_alias, stored_names)):
            dfs.append(
                read_unlisted_csv(
                    self.spark, self.root, unlisted_names, schema, _CSV_OPTIONS
                )
            )

        def get_column(name: str) -> Column:
            return (
                null_if_empty(f"field_{positions[name]}")
                if name in positions
                else lit(None).cast("string")
            )

        return reduce(DataFrame.union, dfs).select(
            "file_path", *(get_column(name).alias(name) for name in RAW_COLUMNS)
        )

    def _stored_name(self, path: str) -> str:
        alias = get_readable_path(path)
        return (
            alias
            if alias == path or self._files.exists(f"{self.root}/{alias}")
            else path
        )

    def _file_path(self) -> Column:
        # Escape literal plus signs in the path, which url_decode would otherwise turn into spaces.
        uri = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
        prefix = self._files.absolute(self.root).rstrip("/") + "/"
        relative_path = regexp_replace(
            uri, rf"(?s)\A[^:]+:(?://[^/]*)?+.{{{len(prefix)}}}", ""
        )
        encoded_path = regexp_extract(
            uri, rf"/(?:{_ALIAS_PREFIX}|{_REST_PREFIX})([^/]+)(?:/\d+)?\z", 1
        )
        is_alias_or_continuation = col("_metadata.file_name").rlike(
            rf"\A(?:{_ALIAS_PREFIX}|\d+\z)"
        )
        return when(is_alias_or_continuation, url_decode(encoded_path)).otherwise(
            relative_path
        )


def restore_files_from_lines(lines_df: DataFrame) -> str:
    """Restore files from ``file_path``, ``line_no`` and ``line_text`` rows and return the folder containing them.

    Tasks write the files in parallel, splitting large ones into parts of ``PART_LINES`` lines. The files are then
    moved to their original paths or aliases. :class:`CsvArchive` reads parts and aliases as the original file.
    """
    spark = lines_df.sparkSession
    folder = create_scratch_folder(spark, "archive")
    keys = ("file_path", "part")
    df = (
        _split_into_parts(lines_df)
        .repartition(*keys)
        .sortWithinPartitions(*keys, "line_no")
        .select(*keys, "line_text")
    )
    df.write.option("maxRecordsPerFile", 0).partitionBy(*keys).text(f"{folder}/written")

    fs = FileSystem(spark, folder)
    parts_by_path = defaultdict(list)
    for part_file in fs.files_under(f"{folder}/written"):
        if match := re.match(r"file_path=(.+)/part=(-?\d+)/", part_file):
            parts_by_path[PurePosixPath(unquote(match[1]))].append(
                (int(match[2]), part_file)
            )
    fs.make_folder(f"{folder}/files")
    for path, parts in parts_by_path.items():
        if path.is_absolute() or ".." in path.parts:
            raise ValueError(f"{path} lies outside the archive")
        for index, (_, part_file) in enumerate(sorted(parts)):
            name = (
                f"{_get_continuation_folder(str(path))}/{index}"
                if index
                else get_readable_path(str(path))
            )
            fs.move(f"{folder}/written/{part_file}", f"{folder}/files/{name}")
    return f"{folder}/files"


def _split_into_parts(lines_df: DataFrame) -> DataFrame:
    """Assign each line a ``part`` number and copy each file's header line into its subsequent parts."""
    df = lines_df.select(
        "file_path",
        "line_no",
        "line_text",
        floor(col("line_no") / PART_LINES).alias("part"),
    )
    files_df = df.groupBy("file_path").agg(
        F.min("line_no").alias("line_no"), collect_set("part").alias("parts")
    )
    multipart_files_df = files_df.filter(size("parts") > 1)
    if multipart_files_df.isEmpty():
        return df
    headers_df = lookup_join(df, multipart_files_df, ["file_path", "line_no"])
    header_copies_df = headers_df.withColumn(
        "part", explode(array_except("parts", array("part")))
    )
    return df.unionByName(header_copies_df.drop("parts"))


def replay_files(
    lines_df: DataFrame, inbox: str, num_batches: int = 2
) -> Iterator[int]:
    """Restore the files in ``lines_df`` and move them to ``inbox`` in batches, yielding the batch index after each."""
    spark = lines_df.sparkSession
    archive = CsvArchive(spark, restore_files_from_lines(lines_df))
    stored_names = archive.stored_names()
    fs = FileSystem(spark, inbox)
    fs.make_folder(inbox)
    for batch_index in range(num_batches):
        for name in stored_names[batch_index::num_batches]:
            continuation_folder = _get_continuation_folder(path_named(name))
            if fs.exists(f"{archive.root}/{continuation_folder}"):
                fs.move(
                    f"{archive.root}/{continuation_folder}",
                    f"{inbox}/{continuation_folder}",
                )
            fs.move(f"{archive.root}/{name}", f"{inbox}/{name}")
        yield batch_index
