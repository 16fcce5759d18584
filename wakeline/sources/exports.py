"""CSV and text exports for users and downstream tools. Reruns overwrite previous exports but never unrelated files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wakeline.sources.files import FileSystem

# Standard CSV: quotes escaped by doubling, UTC timestamps and whitespace preserved.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_single_csv(df: DataFrame, folder: str, sort_columns: Sequence[str]) -> None:
    """Write a single sorted CSV file. Intended for bounded results, such as top candidates or one event's tracks."""
    _write_csv(df.repartition(1).sortWithinPartitions(*sort_columns), folder)


def export_grouped_csv(
    df: DataFrame, folder: str, group_column: str, sort_columns: Sequence[str]
) -> None:
    """Write CSV files in parallel, keeping each group's rows together in one file, sorted by ``sort_columns``."""
    _write_csv(
        df.repartition(group_column).sortWithinPartitions(group_column, *sort_columns),
        folder,
    )


def export_text(lines_df: DataFrame, folder: str, file_name: str) -> None:
    """Write a small single-column DataFrame to one text file named ``file_name`` in ``folder``."""
    fs = FileSystem(lines_df.sparkSession, folder)
    fs.require_replaceable(folder, file_name)
    lines_df.repartition(1).write.mode("overwrite").text(folder)
    (part_file,) = (name for name in fs.names_in(folder) if name.startswith("part-"))
    fs.move(f"{folder}/{part_file}", f"{folder}/{file_name}")


def _write_csv(df: DataFrame, folder: str) -> None:
    FileSystem(df.sparkSession, folder).require_replaceable(folder)
    df.write.options(**CSV_OPTIONS).csv(folder, mode="overwrite")
