import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    preserves_conflicting_columns,
    documents,
    edge_case_rows,
    uses_python_workers,
    table,
    with_conflicting_columns,
)
from wakeline.llm.merkle import (
    SENTENCE_PATTERN,
    fingerprint_documents,
    build_merkle_tree,
    diff_trees,
    tree_similarity,
)


def reference_root_hash(text):
    def digest(content):
        return hashlib.sha256(content.encode()).hexdigest()

    sections = [""]
    for paragraph in (text or "").split("\n"):
        sections[-1] += (leaf := digest(f"paragraph:{paragraph}"))
        if not paragraph or leaf[0] in "01":
            sections.append("")
    return digest(
        "document:"
        + "".join(digest(f"section:{leaves}") for leaves in sections if leaves)
    )


def reference_similarity(old, new):
    def count_sentences(text):
        return Counter(
            sentence
            for paragraph in text.split("\n")
            for sentence in re.findall(SENTENCE_PATTERN, f"{paragraph} ")
        )

    return (
        2
        * sum(map(len, (count_sentences(old) & count_sentences(new)).elements()))
        / (len(old + new) + 2)
    )


def compare_text_pairs(spark, pairs):
    texts = table(
        spark,
        "n int, old string, new string",
        [(n, *pair) for n, pair in enumerate(pairs)],
    )
    trees = texts.select(
        "n",
        build_merkle_tree("old").alias("old"),
        build_merkle_tree("new").alias("new"),
    )
    old, new = col("old"), col("new")
    rows = trees.select(
        "n",
        diff_trees(old, new).alias("edits"),
        tree_similarity(old, new).alias("likeness"),
    ).collect()
    return [([tuple(edit) for edit in row.edits], row.likeness) for row in sorted(rows)]


def test_diff_locates_added_and_removed_paragraphs(spark):
    pairs = [
        ("a\nbb\nc", "a\nbb\nc"),
        ("a\nbb\nc", "a\nxxxx\nc"),
        ("a\nc", "new\na\nc"),
        ("a", "b"),
        (None, ""),
    ]
    assert compare_text_pairs(spark, [*pairs, ("a\nb", "b\na")]) == [
        ([], 1.0),
        ([("added", 1, 5), ("removed", 1, 3)], 0.5),
        ([("added", 0, 4)], pytest.approx(2 / 3)),
        ([("added", 0, 2), ("removed", 0, 2)], 0.0),
        ([], 1.0),
        ([], 1.0),
    ]


def test_similarity_includes_unchanged_part_of_edited_paragraph(spark):
    unchanged = "The first sentence stays. "
    original = "The second one will go."
    replacement = "Another takes its place."
    pairs = [
        (f"title\n{unchanged}{original}", f"title\n{unchanged}{replacement}"),
        ("ab" * 128, "ab" * 64 + "c" * 128),
    ]
    assert compare_text_pairs(spark, pairs) == [
        ([("added", 1, 51), ("removed", 1, 50)], pytest.approx(64 / 113)),
        ([("added", 0, 257), ("removed", 0, 257)], pytest.approx(128 / 257)),
    ]


def test_similarity_uses_minimum_count_of_repeated_sentence(spark):
    sentence = "The same sentence again. "
    repeat_counts = [(3, 3), (5, 2), (2, 5), (1, 4), (0, 3), (50_000, 40_000)]
    pairs = [
        (sentence * old_count + "Old end.", sentence * new_count + "New end.")
        for old_count, new_count in repeat_counts
    ]
    expected = [
        2 * 25 * min(counts) / (25 * sum(counts) + 18) for counts in repeat_counts
    ]
    assert [
        similarity for _, similarity in compare_text_pairs(spark, pairs)
    ] == pytest.approx(expected)


def test_similarity_matches_reference_on_random_texts(spark):
    rng = random.Random(0)
    fragments = [
        "\n",
        "\n",
        "\n\n",
        "😀" * 70,
        "\r",
        "語。",
        *("é" * length + ". " for length in range(10, 20)),
    ]
    pairs = [
        tuple("".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in "ab")
        for _ in range(150)
    ]
    for (old, new), (_, similarity) in zip(
        pairs, compare_text_pairs(spark, pairs), strict=True
    ):
        assert similarity == pytest.approx(reference_similarity(old, new))


def test_insertion_in_large_paragraph_reduces_similarity_by_one_sentence(spark):
    sentences = [f"This is sentence {n}." for n in range(50_000)]
    old = " ".join(sentences)
    new = " ".join([*sentences[:17], "This one was inserted.", *sentences[17:]])
    assert (1 - compare_text_pairs(spark, [(old, new)])[0][1]) * (
        len(old + new) + 2
    ) == pytest.approx(23)


def test_paragraph_insertion_changes_few_section_hashes(spark):
    lines = [f"paragraph {n}" for n in range(30_000)]
    old = "\n".join(lines)
    new = "\n".join([*lines[:17], "inserted", *lines[17:]])
    assert compare_text_pairs(spark, [(old, new)])[0][0] == [("added", 17, 9)]
    trees = (
        fingerprint_documents(documents(spark, [(0, old), (1, new)]))
        .select("tree.sections.hash")
        .collect()
    )
    assert (
        len(trees[0].hash) > 3_000 and len(set(trees[0].hash) ^ set(trees[1].hash)) <= 3
    )


def test_root_hashes_match_only_for_equal_texts(spark):
    rows = [
        *edge_case_rows(),
        *enumerate(["a\nb", "a\n\nb", "a\nb\n", "ab", "b\na", "a\r\nb", "\n"], 10),
    ]
    result = fingerprint_documents(with_conflicting_columns(documents(spark, rows)))
    actual = result.select("text", "fingerprint").collect()
    assert len(actual) == len(rows) and all(
        row.fingerprint == reference_root_hash(row.text) for row in actual
    )
    assert len({row.fingerprint for row in actual}) == len(
        {row.text or "" for row in actual}
    )
    assert preserves_conflicting_columns(
        result, but=["tree"]
    ) and not uses_python_workers(result)
    assert fingerprint_documents(documents(spark, [])).isEmpty()
