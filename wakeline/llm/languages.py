"""Language identification for documents that may contain multiple languages.

Each text is modelled as a mixture in which every short segment is drawn from one language's byte n-gram model.
Expectation-maximisation estimates the proportions, and a language is added to the document's set only if it improves
the likelihood by more than a penalty (based on Lui, Lau and Baldwin, "Automatic Detection and Language Identification
of Multilingual Documents", 2014).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, coalesce, col, get, lit, when

from wakeline.llm.batches import (
    CHUNK_BYTES,
    iter_chunks,
    map_texts,
    encode_utf8,
    iter_binary_values,
)
from wakeline.llm.expressions import nested_literal, pack_row, unpack_row

UNDETERMINED = "und"
# A model takes one megabyte per language, so this limits how much data is collected and broadcast.
MAX_LANGUAGES = 200

_BUCKET_BITS = 18
_BUCKETS = 1 << _BUCKET_BITS
# Maps each n-gram length to the odd multiplier used to hash it.
_ORDERS = {2: 0x9E3779B1, 3: 0x85EBCA77, 4: 0xC2B2AE3D}
_SEGMENT_BYTES = 16
# Non-letter ASCII maps to the zero byte, so n-grams without a letter all hash to bucket 0.
_BLANKED = bytes(
    code if code > 127 or chr(code).isalpha() else 0 for code in range(256)
)
_MARGIN = bytes(max(_ORDERS) - 1)
_UNSEEN_SHARE = 0.02
# Boilerplate appears under every label at slightly different rates, so likelihood ratios up to this are ignored.
_INDIFFERENT_ODDS = 2.0
# Cap each segment's likelihood ratio so that a name or an address cannot add a language on its own.
_GREATEST_ODDS = 1e4
_EM_STEPS = 10


@dataclass(frozen=True)
class LanguageModel:
    """Alphabetically sorted ``languages`` and their log-likelihoods per n-gram bucket, normalised to a maximum of 0."""

    languages: list[str]
    log_likelihoods: np.ndarray


def fit_languages(
    examples: DataFrame, *, text: str = "text", language: str = "lang"
) -> LanguageModel:
    """Fit a model from per-language n-gram counts of all ``examples``, ignoring rows with no label or no letters.

    Each task pre-aggregates its counts, so at most one row per task, language and bucket is shuffled. Duplicate
    rows are counted each time. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` distinct labels.
    """
    labelled_df = examples.select(
        col(language).cast("string").alias("label"), col(text).alias("text")
    )
    labels = sorted(
        label
        for (label,) in labelled_df.select("label")
        .dropna()
        .distinct()
        .take(MAX_LANGUAGES + 1)
    )
    if len(labels) > MAX_LANGUAGES:
        raise ValueError(f"{language} has more than {MAX_LANGUAGES} distinct values")

    label_index = (
        array_position(nested_literal(labels, "array<string>"), col("label")) - 1
    )
    valid_df = labelled_df.filter(col("label").isNotNull() & _has_letter("text"))
    indexed_df = valid_df.select(
        label_index.alias("language"), encode_utf8("text").alias("text")
    )
    partial_counts = indexed_df.mapInArrow(
        _count_ngrams, "language bigint, bucket bigint, count bigint"
    )
    totals = (
        partial_counts.groupBy("language", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )

    counts = np.zeros((_BUCKETS, len(labels)), np.float32)
    counts[totals["bucket"].to_numpy(), totals["language"].to_numpy()] = totals[
        "count"
    ].to_numpy()
    observed = np.flatnonzero(counts.any(axis=0))
    frequencies = counts[:, observed] / counts[:, observed].sum(
        axis=0, dtype=np.float64
    ).astype(np.float32)
    smoothed = (1 - _UNSEEN_SHARE) * frequencies + _UNSEEN_SHARE / _BUCKETS
    likelihood_ratios = np.minimum(
        _INDIFFERENT_ODDS * smoothed / smoothed.max(axis=1, keepdims=True, initial=0), 1
    )
    return LanguageModel(
        [labels[column] for column in observed],
        np.ascontiguousarray(np.log(likelihood_ratios)),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text: str = "text", penalty: float = 3.0
) -> DataFrame:
    """Add ``languages`` (``lang`` and ``share``, largest first), ``lang_pred`` and ``score``, using the full text.

    ``lang_pred`` is the top language and ``score`` is its share of the letters. Each additional language must improve
    the log-likelihood by ``penalty`` times the log of the segment count. Ties are broken alphabetically. A null text,
    a text with no letters or a model with no languages gives ``und``, a score of 0 and an empty ``languages`` array.
    Rows are processed independently, without a shuffle, so duplicate rows get identical results and empty input gives
    empty output. Input columns with the same name as an output column are replaced; all others are preserved.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(
        (model.languages, model.log_likelihoods)
    )
    mixture = map_texts(
        when(_has_letter(text), col(text)),
        lambda: partial(
            _predict_language_shares, LanguageModel(*model_bc.value), penalty
        ),
        "array<struct<lang: string, share: double>>",
    )
    top_language = get("languages", 0)
    return unpack_row(
        pack_row(docs, languages=mixture),
        lang_pred=coalesce(top_language["lang"], lit(UNDETERMINED)),
        score=coalesce(top_language["share"], lit(0.0)),
        languages="languages",
    )


def _has_letter(text: str) -> Column:
    return col(text).rlike(r"\p{L}")


def _pad_and_concat(texts: list[bytes]) -> tuple[bytes, np.ndarray]:
    """Return the lowercased, concatenated texts and the segment count of each.

    Each text is padded to a whole number of segments so that no n-gram spans two texts.
    """
    normalised = [
        _MARGIN + text.decode(errors="replace").lower().encode().translate(_BLANKED)
        for text in texts
    ]
    counts = [-(-len(text) // _SEGMENT_BYTES) for text in normalised]
    padded = (
        text.ljust(count * _SEGMENT_BYTES, b"\0")
        for text, count in zip(normalised, counts, strict=True)
    )
    return b"".join([*padded, _MARGIN]), np.array(counts)


def _ngram_buckets(buffer: bytes) -> Iterator[list[np.ndarray]]:
    """Hash the n-grams at every byte offset, yielding one array of buckets per n-gram length for each block."""
    windows = np.ndarray(len(buffer) - len(_MARGIN), "<u4", buffer, strides=(1,))
    for start in range(0, len(windows), CHUNK_BYTES):
        block = windows[start : start + CHUNK_BYTES].copy()
        yield [
            (block & (256**n - 1)) * np.uint32(factor) >> (32 - _BUCKET_BITS)
            for n, factor in _ORDERS.items()
        ]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[int, np.ndarray] = {}
    for batch in batches:
        languages = batch["language"].to_numpy()
        for language in np.unique(languages):
            total = counts.setdefault(language, np.zeros(_BUCKETS, np.int64))
            for texts in iter_chunks(
                iter_binary_values(batch["text"].filter(languages == language))
            ):
                for buckets in _ngram_buckets(_pad_and_concat(texts)[0]):
                    total += np.bincount(np.concatenate(buckets), minlength=_BUCKETS)
    for language, total in counts.items():
        buckets = np.flatnonzero(total[1:]) + 1
        yield pa.record_batch(
            {
                "language": np.full(len(buckets), language),
                "bucket": buckets,
                "count": total[buckets],
            }
        )


@dataclass(frozen=True)
class _Segments:
    """Segments of a batch of texts: ``likelihoods`` by language and segment, ``weights``, and ``counts`` per text."""

    likelihoods: np.ndarray
    weights: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], model: LanguageModel) -> "_Segments":
        buffer, counts = _pad_and_concat(texts)
        # Each byte appears in sum(_ORDERS) overlapping n-grams but should only count once.
        byte_weights = np.full(_SEGMENT_BYTES, 1 / sum(_ORDERS), np.float32)
        blocks = []
        for buckets in _ngram_buckets(buffer):
            byte_scores = sum(
                model.log_likelihoods.take(bucket_ids, axis=0) for bucket_ids in buckets
            )
            blocks.append(
                byte_weights
                @ byte_scores.reshape(-1, _SEGMENT_BYTES, len(model.languages))
            )
        log_likelihoods = np.ascontiguousarray(np.concatenate(blocks).T)
        letter_mask = (
            np.frombuffer(buffer, np.uint8)[: -len(_MARGIN)].reshape(-1, _SEGMENT_BYTES)
            > 0
        )
        likelihoods = np.maximum(
            np.exp(log_likelihoods - log_likelihoods.max(axis=0)), 1 / _GREATEST_ODDS
        )
        return cls(likelihoods, letter_mask.mean(axis=1, dtype=np.float32), counts)

    def restricted(self, texts: np.ndarray, languages: np.ndarray) -> "_Segments":
        """Filter by the ``texts`` mask, limiting each text to the languages in its column of ``languages``."""
        segment_idx = np.flatnonzero(np.repeat(texts, self.counts))
        language_idx = np.repeat(languages[:, texts], self.counts[texts], axis=1)
        return _Segments(
            self.likelihoods[language_idx, segment_idx],
            self.weights[segment_idx],
            self.counts[texts],
        )

    def estimate(self) -> tuple[np.ndarray, np.ndarray]:
        """Run expectation-maximisation on all texts. Return shares by language and text, and log-likelihoods."""
        starts = np.cumsum(self.counts) - self.counts
        joint = self.likelihoods
        for _ in range(_EM_STEPS if len(joint) > 1 else 1):
            expected = (
                np.add.reduceat(
                    joint * (self.weights / joint.sum(axis=0)), starts, axis=1
                )
                + 1e-12
            )
            shares = expected / expected.sum(axis=0)
            joint = self.likelihoods * np.repeat(shares, self.counts, axis=1)
        return shares, np.add.reduceat(
            self.weights * np.log(joint.sum(axis=0)), starts, dtype=np.float64
        )


def _select_languages(segments: _Segments, penalty: float) -> np.ndarray:
    """Return shares by language and text, using greedy forward selection.

    Languages are added in descending order of unrestricted share while the penalised log-likelihood improves.
    """
    unrestricted_shares, _ = segments.estimate()
    ranking = np.argsort(-unrestricted_shares, axis=0, kind="stable")
    scaled_penalties = penalty * np.log1p(segments.counts)
    selected_shares = np.zeros(unrestricted_shares.shape)
    best_scores = np.full(len(scaled_penalties), -np.inf)
    active = np.ones(len(scaled_penalties), bool)
    for num_languages in range(1, len(ranking) + 1):
        shares, log_likelihood = segments.restricted(
            active, ranking[:num_languages]
        ).estimate()
        penalised_scores = log_likelihood - num_languages * scaled_penalties[active]
        improved = penalised_scores > best_scores[active]
        active[np.flatnonzero(active)[~improved]] = False
        if not active.any():
            break
        best_scores[active] = penalised_scores[improved]
        selected_shares[ranking[:num_languages, active], np.flatnonzero(active)] = (
            shares[:, improved]
        )
    return selected_shares / selected_shares.sum(axis=0)


def _predict_language_shares(
    model: LanguageModel, penalty: float, texts: list[bytes]
) -> pa.Array:
    shares = np.zeros((len(texts), len(model.languages)))
    if model.languages:
        shares = _select_languages(_Segments.of(texts, model), penalty).T
        shares[[not text for text in texts]] = 0
    text_idx, language_idx = np.nonzero(shares)
    language_idx = language_idx[np.lexsort((-shares[text_idx, language_idx], text_idx))]
    labels = pa.array(model.languages, pa.string()).take(language_idx)
    entries = pa.StructArray.from_arrays(
        [labels, pa.array(shares[text_idx, language_idx])], ["lang", "share"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(text_idx, np.arange(len(texts) + 1)), entries
    )
