import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, lit, when

from tests.llm.corpus import (
    preserves_conflicting_columns,
    documents,
    edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
)
from wakeline.llm import quality
from wakeline.llm.attention import (
    AttentionPooling,
    encode,
    compute_gradients,
    init_parameters,
)
from wakeline.llm.passages import passage_counts, passage_features
from wakeline.llm.quality import fit_quality, score_quality
from wakeline.llm.queries import quality_scores
from wakeline.sources.tables import read_table

LABEL_SCHEMA = "doc_id bigint, quality int"
# Synthetic spam text.
SPAM = " WIN $$$ NOW!!! CLICK >>> HERE ###" * 20


def generate_spam_text(seed, words_before, words_after):
    return (
        f"{generate_text(seed, words_before)}{SPAM} {generate_text(-seed, words_after)}"
    )


@pytest.fixture(scope="module")
def model(spark):
    """Train a quality model on a corpus where every other document has one spam passage at a varying offset."""
    rows = [
        (
            n,
            (
                generate_text(n, 700)
                if n % 2
                else generate_spam_text(n, 7 * n, 600 - 7 * n)
            ),
        )
        for n in range(80)
    ]
    return fit_quality(
        documents(spark, rows),
        table(spark, LABEL_SCHEMA, [(n, n % 2) for n in range(80)]),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    parameters = {
        name: rng.normal(0, 0.3, value.shape)
        for name, value in init_parameters(5, rng).items()
    }
    features = rng.normal(size=(9, 5))
    counts = np.array([1, 5, 3])
    labels = np.array([1.0, 0.0, 0.5])

    def compute_loss(params):
        probabilities = AttentionPooling(
            params, encode(params, features), counts
        ).probabilities
        return -np.mean(
            labels * np.log(probabilities) + (1 - labels) * np.log(1 - probabilities)
        )

    for name, gradient in compute_gradients(
        parameters, features, counts, labels
    ).items():
        step = rng.normal(0, 1e-6, gradient.shape)
        loss_delta = compute_loss(
            parameters | {name: parameters[name] + step}
        ) - compute_loss(parameters | {name: parameters[name] - step})
        assert loss_delta == pytest.approx(2 * np.sum(gradient * step), rel=1e-4), name


def test_passage_features_are_independent_of_batching():
    texts = [
        b"a b c",
        b"",
        b"a b c a b c",
        generate_text(1, 300).encode(),
        b"c",
        generate_text(2, 60_000).encode(),
        b"c c",
    ]
    batch_features = np.concatenate(list(passage_features(texts)))
    assert len(batch_features) == passage_counts(texts).sum()
    assert np.array_equal(
        batch_features,
        np.concatenate([block for text in texts for block in passage_features([text])]),
    )


def test_attention_detects_trailing_spam_passage(spark, model):
    docs = documents(
        spark, [(0, generate_spam_text(500, 1500, 5)), (1, generate_text(501, 1500))]
    )
    spam_row, clean_row = score_quality(docs, model).orderBy("doc_id").collect()
    assert (spam_row.predicted, clean_row.predicted) == (0, 1)
    assert (
        sum(spam_row.attention) == pytest.approx(1, abs=1e-5)
        and sum(spam_row.attention[-2:]) > 0.5
    )


def test_handles_edge_case_rows(spark, model):
    result = score_quality(
        with_conflicting_columns(documents(spark, edge_case_rows())).withColumn(
            "score", lit("")
        ),
        model,
    )
    rows = result.drop("text").collect()
    scores = {row.doc_id: row.score for row in rows}
    assert len(rows) == len(edge_case_rows()) and scores[1] == pytest.approx(
        scores[2], abs=1e-6
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    assert preserves_conflicting_columns(result)


def test_scores_are_one_half_without_training_examples(spark):
    docs = documents(spark, edge_case_rows())
    untrained_model = fit_quality(
        docs, table(spark, LABEL_SCHEMA, [(None, 1), (2, None), (99, 0)])
    )
    assert {
        row.score
        for row in score_quality(docs, untrained_model).select("score").collect()
    } == {0.5}
    assert score_quality(docs.limit(0), untrained_model).isEmpty()


def test_training_sample_is_bounded_untruncated_and_deduplicated(spark, monkeypatch):
    monkeypatch.setattr(
        quality, "_fit", lambda texts, labels, _: dict(zip(texts, labels, strict=True))
    )
    rows = [(n, f"{n:03d}" * 100) for n in range(50)]
    docs = documents(spark, rows * 2)
    labels = table(
        spark, LABEL_SCHEMA, [(n, label) for n in range(50) for label in (0, 1)]
    )
    assert len(fit_quality(docs, labels, sample_documents=20)) == 20
    sample = fit_quality(docs, labels, sample_bytes=1_000)
    assert [(len(text), label) for text, label in sample.items()] == [(300, 0.5)] * 3


def test_held_out_labels_do_not_leak_into_training(spark, data_root, tmp_path):
    labels = read_table(spark, f"{data_root}/sf0.01", "labels")
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    flipped_label = when(is_held_out, 1 - col("quality")).otherwise(col("quality"))
    labels.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(
        data_root / "sf0.01" / "documents.parquet"
    )
    rows = (
        quality_scores(spark, str(tmp_path))
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    assert len(rows) == labels.filter(is_held_out).count()
    for label in (0, 1):
        assert (
            np.mean([row.predicted == label for row in rows if row.quality == label])
            > 0.9
        )
