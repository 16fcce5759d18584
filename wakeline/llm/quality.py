"""Document quality classifier using multiple-instance learning over passages.

Passages are encoded and pooled with gated attention, and the pooled representation is scored. A single low-quality
passage can therefore determine a long document's score, even though training uses only document-level labels.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, length, xxhash64

from wakeline.llm.attention import (
    Parameters,
    AttentionPooling,
    TrainingSettings,
    encode,
    train,
)
from wakeline.llm.batches import map_texts, encode_utf8
from wakeline.llm.expressions import pack_row, unpack_row
from wakeline.llm.passages import (
    FEATURES,
    WORD_FEATURES,
    passage_counts,
    passage_features,
)
from wakeline.sources.scratch import materialize

# Word features are numerous enough to overfit a small sample, so they are regularised more than the other features.
_WORD_CAUTION = 30.0


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    sample_documents: int = 8_000,
    sample_bytes: int = 32 << 20,
    training: TrainingSettings = TrainingSettings(),
) -> Parameters:
    """Train the classifier on the subset of ``docs`` labelled 1 (good) or 0 (bad) in ``labels``.

    Training uses at most ``sample_documents`` untruncated texts totalling at most ``sample_bytes``, sampled by id
    hash. Null ids and labels are ignored, multiple labels for an id are averaged, and duplicate rows are dropped.
    With no training examples, the model scores every text 0.5.
    """
    texts = docs.select(col(doc_id).alias("id"), encode_utf8(text).alias("text"))
    valid_labels = labels.select(
        col(doc_id).alias("id"), col(label).cast("double").alias("label")
    ).dropna()
    doc_labels = (
        valid_labels.groupBy("id")
        .agg(avg("label").alias("label"))
        .join(texts.select("id").distinct(), "id")
    )
    sampled_labels = doc_labels.orderBy(xxhash64("id"), "id").limit(sample_documents)
    examples = texts.join(broadcast(sampled_labels), "id").filter(
        length("text") <= sample_bytes
    )
    examples = materialize(
        examples.withColumn("draw", xxhash64("id", "text")).dropDuplicates(["draw"])
    )

    running_window = Window.orderBy("draw").rowsBetween(Window.unboundedPreceding, 0)
    sizes = (
        examples.select("draw", length("text").alias("bytes"))
        .orderBy("draw")
        .limit(sample_documents)
    )
    within_budget = sizes.withColumn(
        "total", F.sum("bytes").over(running_window)
    ).filter(col("total") <= sample_bytes)
    sample = (
        examples.join(broadcast(within_budget), "draw", "left_semi")
        .toArrow()
        .sort_by("draw")
    )
    return _fit(
        sample["text"].to_pylist(),
        sample["label"].to_numpy().astype(np.float32),
        training,
    )


def score_quality(
    docs: DataFrame, model: Parameters, *, text: str = "text", threshold: float = 0.7
) -> DataFrame:
    """Add ``score`` (probability of label 1), ``predicted`` (1 if ``score >= threshold``, else 0) and ``attention``.

    ``attention`` lists the passage weights in order, showing which passages drove the score. The full text is split
    into equal passages of at most 512 bytes. Null and empty texts are scored as a single empty passage. Rows are
    scored independently, without a shuffle, so duplicates get equal scores and empty input gives empty output.
    Existing columns with the output names are overwritten; all others are preserved.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    prediction = map_texts(
        text,
        lambda: partial(_judge, model_bc.value),
        "score double, attention array<float>",
    )
    return unpack_row(
        pack_row(docs, verdict=prediction),
        score="verdict.score",
        predicted=(col("verdict.score") >= threshold).cast("int"),
        attention="verdict.attention",
    )


def _fit(
    texts: list[bytes], labels: np.ndarray, training: TrainingSettings
) -> Parameters:
    counts = passage_counts(texts)
    features = np.empty((counts.sum(), FEATURES), np.float16)
    offset = 0
    for block in passage_features(texts):
        features[offset : offset + len(block)] = block
        offset += len(block)
    penalty_factors = np.where(
        np.arange(FEATURES) < WORD_FEATURES, _WORD_CAUTION, 1
    ).astype(np.float32)
    return train(features, counts, labels, penalty_factors, training)


def _judge(model: Parameters, texts: list[bytes]) -> pa.Array:
    counts = passage_counts(texts)
    pooling = AttentionPooling(
        model,
        np.concatenate([encode(model, block) for block in passage_features(texts)]),
        counts,
    )
    attention = pa.ListArray.from_arrays(np.r_[0, np.cumsum(counts)], pooling.weights)
    return pa.StructArray.from_arrays(
        [pooling.probabilities.astype(np.float64), attention], ["score", "attention"]
    )
