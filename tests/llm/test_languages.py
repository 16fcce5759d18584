import pytest
from pyspark.sql.functions import col, crc32, lit, when

from tests.llm.corpus import (
    SYLLABLES,
    preserves_conflicting_columns,
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from wakeline.llm import languages
from wakeline.llm.languages import fit_languages, identify_languages
from wakeline.llm.queries import language_mixtures
from wakeline.sources.tables import read_table


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(seed, 200, language), language)
        for language in SYLLABLES
        for seed in range(15)
    ]
    return fit_languages(
        documents(
            spark,
            [
                *rows,
                (90, "1234", "digits"),
                (91, generate_text(1), None),
                (92, None, "aa"),
            ],
        )
    )


def detect_language_shares(spark, model, texts, **options):
    rows = (
        identify_languages(documents(spark, enumerate(texts)), model, **options)
        .orderBy("doc_id")
        .collect()
    )
    return [dict(row.languages) for row in rows]


def test_learns_only_from_labelled_texts_with_letters(model):
    assert model.languages == ["aa", "bb", "cc"]


def test_language_shares_are_proportional_to_byte_counts(spark, model):
    segments = {
        "bb": generate_text(100, 150, "bb"),
        "aa": generate_text(101, 100, "aa"),
        "cc": generate_text(102, 30, "cc"),
    }
    n_bytes = {
        language: len(text.replace(" ", "").encode())
        for language, text in segments.items()
    }
    (mixture,) = detect_language_shares(spark, model, ["\n".join(segments.values())])
    assert list(mixture) == ["bb", "aa", "cc"]
    assert mixture == pytest.approx(
        {name: count / sum(n_bytes.values()) for name, count in n_bytes.items()},
        abs=0.02,
    )


def test_switch_penalty_suppresses_isolated_foreign_word(spark, model):
    text = f"{generate_text(103, 200)} verschlichkeitung {generate_text(104, 200)}"
    assert detect_language_shares(spark, model, [text]) == [{"aa": 1.0}]
    assert list(detect_language_shares(spark, model, [text], penalty=0.01)[0]) == [
        "aa",
        "bb",
    ]


def test_identifies_uppercase_and_short_texts(spark, model):
    mixtures = detect_language_shares(
        spark, model, [generate_text(105, 40, "cc").upper(), "Lichung!", "tsuki"]
    )
    assert mixtures == [{"cc": 1.0}, {"bb": 1.0}, {"aa": 1.0}]


def test_long_text_is_not_truncated(spark, model):
    (mixture,) = detect_language_shares(
        spark,
        model,
        [generate_text(106, 50_000, "aa") + generate_text(107, 70_000, "bb")],
    )
    assert list(mixture) == ["bb", "aa"]


def test_shared_boilerplate_does_not_affect_prediction(spark):
    footer = " please accept our cookies" * 4
    rows = [
        (n, generate_text(n, num_words, lang) + footer, lang)
        for lang, num_words in [("aa", 150), ("bb", 70)]
        for n in range(9)
    ]
    assert detect_language_shares(
        spark, fit_languages(documents(spark, rows)), [generate_text(20, 8) + footer]
    ) == [{"aa": 1.0}]


def test_ties_resolve_to_first_language(spark):
    tied_model = fit_languages(
        documents(
            spark, [(1, generate_text(1), "second"), (2, generate_text(1), "first")]
        )
    )
    assert detect_language_shares(spark, tied_model, [generate_text(2)]) == [
        {"first": 1.0}
    ]


def test_handles_edge_case_rows(spark, model):
    docs = with_conflicting_columns(documents(spark, edge_case_rows())).withColumn(
        "score", lit("replaced")
    )
    result = identify_languages(docs, model)
    rows = result.drop("text").collect()
    assert len(rows) == len(edge_case_rows())
    assert {
        row.doc_id
        for row in rows
        if (row.lang_pred, row.score, row.languages) == ("und", 0, [])
    } == {1, 2, 3, 4}
    assert all(
        row.lang_pred in SYLLABLES and 0 < row.score <= 1
        for row in rows
        if row.doc_id not in (1, 2, 3, 4)
    )
    assert preserves_conflicting_columns(result)


def test_handles_empty_tables(spark, model):
    assert identify_languages(documents(spark, []), model).isEmpty()
    assert detect_language_shares(
        spark, fit_languages(documents(spark, [])), ["words"]
    ) == [{}]


def test_rejects_too_many_labels(spark, monkeypatch):
    monkeypatch.setattr(languages, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        fit_languages(documents(spark, [(n, "text", str(n)) for n in range(3)]))


def test_identifies_held_out_documents_without_label_leakage(
    spark, data_root, tmp_path
):
    docs = read_table(spark, f"{data_root}/sf0.01", "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    mislabelled_df = docs.withColumn(
        "lang", when(is_held_out, "leak").otherwise(col("lang"))
    )
    mislabelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    rows = (
        language_mixtures(spark, str(tmp_path))
        .filter("held_out")
        .join(docs.drop("text"), "doc_id")
        .collect()
    )
    assert len(rows) == docs.filter(is_held_out).count()
    assert sum(row.lang_pred == row.lang for row in rows) / len(rows) > 0.98
