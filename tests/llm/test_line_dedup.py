import random
import time
from collections import Counter

import pytest

from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import (
    preserves_conflicting_columns,
    documents,
    edge_case_rows,
    with_conflicting_columns,
)
from wakeline.llm import queries_sql
from wakeline.llm.line_dedup import remove_repeated_lines
from wakeline.llm.queries import deduplicated_lines


def reference_line_dedup(texts, width):
    seen = set()
    for text in texts:
        lines, removed = text.split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for start in range(len(nonblank_indices) - width + 1):
            window = tuple(
                lines[i].strip() for i in nonblank_indices[start : start + width]
            )
            if window in seen:
                removed.update(
                    range(
                        nonblank_indices[start], nonblank_indices[start + width - 1] + 1
                    )
                )
            seen.add(window)
        yield "\n".join(line for i, line in enumerate(lines) if i not in removed)


def run_line_dedup(spark, texts, **options):
    return (
        remove_repeated_lines(documents(spark, enumerate(texts)), **options)
        .orderBy("doc_id")
        .collect()
    )


def test_removes_later_duplicate_windows_and_merges_spans(spark):
    texts = [
        "a b c d",
        "x a b c d y b c d",
        "a b",
        "a b z c d",
        "p q r p q r",
        "a b c d",
        "s s s s s",
    ]
    rows = run_line_dedup(spark, [text.replace(" ", "\n") for text in texts])
    assert [
        (
            row.text.replace("\n", " "),
            row.removed_lines,
            list(map(tuple, row.removed_spans)),
        )
        for row in rows
    ] == [
        ("a b c d", 0, []),
        ("x y", 7, [(1, 4), (6, 8)]),
        ("a b", 0, []),
        ("a b z c d", 0, []),
        ("p q r", 3, [(3, 5)]),
        ("", 4, [(0, 3)]),
        ("s", 4, [(1, 4)]),
    ]


def test_matching_ignores_blank_lines_and_surrounding_whitespace(spark):
    rows = run_line_dedup(
        spark, ["a\nb\nc\n\n\n\n", "top\n\n  a\r\n\nb\nc \n\n\n\nend"]
    )
    assert [row.text for row in rows] == ["a\nb\nc\n\n\n\n", "top\n\n\n\n\nend"]


@pytest.mark.parametrize("width", [1, 3])
def test_matches_sequential_reference_on_random_texts(spark, scattered_tasks, width):
    rng = random.Random(width)
    texts = [
        "\n".join(rng.choices([*"aaaabcdefg", "", " a"], k=rng.randint(0, 12)))
        for _ in range(200)
    ]
    assert [
        row.text for row in run_line_dedup(spark, texts, window_lines=width)
    ] == list(reference_line_dedup(texts, width))


def test_long_document_stays_fast_with_filter_pushdown(spark):
    half = "\n".join(map(str, range(40_000)))
    start_time = time.monotonic()
    (row,) = (
        remove_repeated_lines(documents(spark, [(1, f"{half}\n{half}")]))
        .filter("text <> ''")
        .collect()
    )
    assert time.monotonic() - start_time < 60
    assert row.text == half and row.removed_spans == [(40_000, 79_999)]


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(
        documents(spark, [*edge_case_rows(), (None, "two\nthree\nfour\n5")])
    )
    result = remove_repeated_lines(docs)
    assert Counter(tuple(row)[:4] for row in result.collect()) == Counter(
        [*edge_case_rows(), (None, "5", None, None)]
    )
    assert preserves_conflicting_columns(result)
    assert remove_repeated_lines(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    assert_same_rows(
        deduplicated_lines(spark, data_dir),
        run_sql(queries_sql.DEDUPLICATED_LINES, data_dir),
    )
