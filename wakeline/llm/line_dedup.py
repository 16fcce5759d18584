"""Deduplicate sequences of consecutive lines across the corpus, keeping the first occurrence."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_list,
    flatten,
    inline,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from wakeline.functions.columns import record
from wakeline.llm.expressions import (
    with_pushdown_barrier,
    document_key,
    indices,
    let,
    pack_row,
    runs,
    unpack_row,
)


def remove_repeated_lines(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    window_lines: int = 3,
) -> DataFrame:
    """Remove the lines in any sliding window of ``window_lines`` lines that duplicates an earlier window.

    Replaces ``text`` and adds ``removed_lines`` and ``removed_spans``, the merged zero-based ranges of removed lines
    (``first_line`` to ``last_line``). Occurrences are ordered by id (nulls last) and then by position, so duplicates
    within a document are also removed, and the first occurrence of every distinct line is kept.

    Text is split on line feeds, and lines are trimmed before comparison. Blank lines are excluded from windows and
    dropped only if they fall inside a removed one. Null texts stay null, texts with too few lines are unchanged, and
    a fully duplicated text becomes empty. Different texts with the same id are ordered by hash. Rows with the same id
    and text are treated as one document and all get the same result. Cost is linear in a text's line count at any
    size, and empty input gives empty output. Input columns with the same name as an output column are replaced; all
    others are kept.

    Only the first occurrence of each window is joined back to its document; all other windows must be duplicates.
    First occurrences are found with map-side partial aggregation, so very frequent windows are cheap to shuffle.
    """
    if window_lines < 1:
        raise ValueError("a window needs at least one line")
    # The text has its own column, so clear it in the packed row to avoid shuffling it twice.
    keyed_df = pack_row(docs, key=document_key(doc_id, text), text=text)
    keyed_df = keyed_df.withColumn("row", col("row").withField(f"`{text}`", lit("")))
    lines = split("text", "\n")

    windows_df = keyed_df.select(
        "key", inline(let(lines, partial(_hash_windows, width=window_lines)))
    )
    first_occurrences_df = windows_df.groupBy("high", "low").agg(
        F.min(struct("key", "window")).alias("first")
    )
    originals_df = (
        first_occurrences_df.select("first.*")
        .groupBy("key")
        .agg(collect_list("window").alias("originals"))
    )

    find_duplicates = partial(
        _find_duplicate_lines,
        originals=coalesce("originals", array()),
        width=window_lines,
    )
    flagged_df = keyed_df.join(originals_df, "key", "left").withColumn(
        "removed", with_pushdown_barrier(let(lines, find_duplicates))
    )
    removed = col("removed")
    spans = runs(removed, lambda line, next_line: next_line > line + 1)
    return unpack_row(
        flagged_df,
        **{
            text: when(
                size(removed) > 0, let(lines, partial(_drop_lines, removed))
            ).otherwise(col("text"))
        },
        removed_lines=size(removed),
        removed_spans=transform(
            spans, lambda span: record(first_line=span[0], last_line=array_max(span))
        ),
    )


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(" \t\r"))


def _hash_windows(lines: Column, width: int) -> Column:
    """Return each window's index and 128-bit hash. A 64-bit hash would collide across billions of windows."""

    def build_windows(nonblank_lines: Column) -> Column:
        def hash_window(window: Column) -> Column:
            window_lines = [nonblank_lines[window + offset] for offset in range(width)]
            return record(
                window=window,
                high=xxhash64(*window_lines),
                low=xxhash64(lit(1), *window_lines),
            )

        return transform(indices(size(nonblank_lines) - width + 1), hash_window)

    return let(array_remove(transform(lines, _trim_line), ""), build_windows)


def _find_duplicate_lines(lines: Column, originals: Column, width: int) -> Column:
    """Return the sorted indices of the lines covered by any window that is not in ``originals``."""

    def get_duplicate_indices(nonblank_indices: Column) -> Column:
        duplicate_windows = array_except(
            indices(size(nonblank_indices) - width + 1), originals
        )
        ranges = transform(
            duplicate_windows,
            lambda window: sequence(
                nonblank_indices[window], nonblank_indices[window + width - 1]
            ),
        )
        return array_distinct(flatten(ranges))

    return let(
        F.filter(indices(size(lines)), lambda i: _trim_line(lines[i]) != ""),
        get_duplicate_indices,
    )


def _drop_lines(removed: Column, lines: Column) -> Column:
    return array_join(
        transform(
            array_except(indices(size(lines)), removed), lambda line: lines[line]
        ),
        "\n",
    )
