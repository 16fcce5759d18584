"""Detect license notices with a paragraph classifier and confirm them by template matching.

A multinomial logistic regression on word unigrams and bigrams, with an L1 penalty for sparsity, classifies each
paragraph as a license family, ``unknown`` (a notice for some other license) or no license. Probabilities are
calibrated on held-out paragraphs. Training uses MLlib; inference is a single per-row expression of built-in functions.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from itertools import product

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    array_remove,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    exp,
    explode,
    inline,
    lit,
    log,
    lower,
    octet_length,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from wakeline.functions.columns import record
from wakeline.llm.expressions import (
    nested_literal,
    create_literal_table,
    indices,
    let,
    pack_row,
    unpack_row,
)
from wakeline.llm.license_texts import (
    LICENSE_FAMILIES,
    GENERIC_TEMPLATES,
    NO_LICENSE,
    UNKNOWN,
    LicenseFamily,
    generate_training_paragraphs,
)
from wakeline.sources.scratch import materialize

# Split on lines without words and on line breaks that follow a sentence, so hard-wrapped notices stay intact.
_PARAGRAPH_BREAK = r"\n(?:[^\p{L}\p{N}]{0,200}\n|(?<=[.!?]\n)|(?<=[.!?]\r\n))"
_WORD_SEPARATOR = r"[^\p{L}\p{N}]+"
# Corpus paragraphs with these stems might be notices, so they are excluded from the negative examples.
_LEGAL_STEMS = r"(?i)licen|copyright|rights|permi|redistribut|public domain|proprietary|commons|gpl|cc.?(by|0)"
# N-grams made up entirely of stop words carry no signal.
_STOP_WORDS = "a all an and any are as at be by for from if in is it no not of on or that the this to was with".split()
_PROSE_EXAMPLE_BYTES = 2_000
_TEMPERATURES = (0.5, 0.7, 1.0, 1.4, 2.0)
_UNKNOWN_OFFSETS = (-1.0, -0.5, 0.0, 0.5, 1.0, 2.0)


@dataclass(frozen=True)
class LicenseModel:
    """Per-class intercepts and sparse n-gram weights. The model size is independent of the corpus."""

    families: Mapping[str, LicenseFamily]
    classes: list[str]
    intercepts: list[float]
    weights: dict[str, list[float]]

    def calibrated(self, temperature: float, unknown_offset: float) -> "LicenseModel":
        """Return a copy that divides logits by ``temperature``, then adds ``unknown_offset`` to the unknown class."""
        intercepts = [value / temperature for value in self.intercepts]
        intercepts[self.classes.index(UNKNOWN)] += unknown_offset
        weights = {
            ngram: [value / temperature for value in values]
            for ngram, values in self.weights.items()
        }
        return replace(self, intercepts=intercepts, weights=weights)

    def logits(self, words: Column) -> Column:
        """Compute the per-class logits for a paragraph's ``words``."""
        weight_map = nested_literal(self.weights, "map<string, array<double>>")
        matched_ngrams = array_distinct(
            F.filter(_ngrams(words), lambda ngram: ngram.isin(*self.weights))
        )
        intercepts = nested_literal(self.intercepts, "array<double>")
        return aggregate(
            matched_ngrams,
            intercepts,
            lambda acc, ngram: zip_with(acc, weight_map[ngram], lambda a, b: a + b),
        )


def fit_licenses(
    docs: DataFrame,
    *,
    text: str = "text",
    families: Mapping[str, LicenseFamily] = LICENSE_FAMILIES,
    prose_paragraphs: int = 300,
    examples_per_class: int = 160,
    seed: int = 0,
) -> LicenseModel:
    """Train on augmented notices for ``families``, with up to ``prose_paragraphs`` negatives sampled from ``docs``.

    A quarter of the examples are held out to calibrate the temperature and the logit offset of the unknown class.
    If the corpus is empty, the model is trained on the built-in text only.
    """
    paragraphs_df = docs.select(
        explode(split(text, _PARAGRAPH_BREAK)).alias("paragraph")
    )
    candidates_df = paragraphs_df.filter(
        octet_length("paragraph") <= _PROSE_EXAMPLE_BYTES
    )
    sampled_df = (
        candidates_df.withColumn("draw", xxhash64(lit(seed), "paragraph"))
        .orderBy("draw")
        .limit(prose_paragraphs)
    )
    prose = sorted(
        row.paragraph
        for row in sampled_df.filter(~col("paragraph").rlike(_LEGAL_STEMS)).collect()
    )

    classes = [NO_LICENSE, UNKNOWN, *families]

    def build_examples(per_class: int, seed_offset: int) -> DataFrame:
        examples = generate_training_paragraphs(
            families, prose, per_class, 2 * seed + seed_offset
        )
        rows = [
            dict(label=classes.index(label), wording=wording, context=context)
            for label, wording, context in examples
        ]
        examples_df = create_literal_table(
            docs.sparkSession, rows, "label int, wording string, context string"
        )
        return materialize(
            examples_df.withColumn(
                "words", _tokenize(concat_ws(" ", "wording", "context"))
            )
        )

    holdout_per_class = max(examples_per_class // 4, 1)
    model = _fit_logistic_regression(
        build_examples(examples_per_class - holdout_per_class, 0), families, classes
    )
    return model.calibrated(
        *_fit_calibration(build_examples(holdout_per_class, 1), model)
    )


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    *,
    text: str = "text",
    min_probability: float = 0.5,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Classify each paragraph and add the detected ``notices`` and the sorted, distinct ``licenses``.

    Each notice has a zero-based ``paragraph`` index, the ``predicted`` class, its ``probability``, and a
    ``similarity``: the highest fraction of a template's bigrams found in the paragraph, over that family's templates.
    Its ``license`` is the predicted family if both scores meet their thresholds, and ``unknown`` if only one does.
    A paragraph predicted as unknown counts as a notice only if it matches a generic license phrase.

    Ties resolve to no license first, then to unknown. Null and empty texts have no notices, and long texts are not
    truncated. Rows are processed independently without a shuffle, so duplicate rows get identical results and empty
    input gives empty output. Input columns with the same name as an output column are replaced; all others are kept.
    """
    class_names = nested_literal(model.classes, "array<string>")
    templates = {name: family.templates for name, family in model.families.items()}
    template_map = nested_literal(
        templates | {UNKNOWN: GENERIC_TEMPLATES}, "map<string, array<string>>"
    )

    def classify_paragraph(paragraph: Column, index: Column) -> Column:
        def build_prediction(words: Column, logits: Column) -> Column:
            predicted = class_names[array_position(logits, array_max(logits)) - 1]
            prediction = record(
                paragraph=index,
                predicted=predicted,
                probability=exp(array_max(logits) - _log_sum_exp(logits)),
                similarity=_max_containment(template_map[predicted], words),
            )
            return when(predicted != NO_LICENSE, prediction)

        return let(
            _tokenize(paragraph),
            lambda words: let(
                model.logits(words), lambda logits: build_prediction(words, logits)
            ),
        )

    def is_notice(prediction: Column) -> Column:
        is_likely_family = (prediction["predicted"] != UNKNOWN) & (
            prediction["probability"] >= min_probability
        )
        return is_likely_family | (prediction["similarity"] >= min_similarity)

    def assign_license(notice: Column) -> Column:
        is_confirmed = (notice["probability"] >= min_probability) & (
            notice["similarity"] >= min_similarity
        )
        return notice.withField(
            "license", when(is_confirmed, notice["predicted"]).otherwise(UNKNOWN)
        )

    paragraphs = split(coalesce(col(text), lit("")), _PARAGRAPH_BREAK)
    notices = transform(
        F.filter(transform(paragraphs, classify_paragraph), is_notice), assign_license
    )
    licenses = sort_array(array_distinct("notices.license"))
    return unpack_row(
        pack_row(docs, notices=notices), licenses=licenses, notices="notices"
    )


def _tokenize(paragraph: Column) -> Column:
    normalized = F.replace(lower(paragraph), lit("licenc"), lit("licens"))
    return array_remove(split(normalized, _WORD_SEPARATOR), "")


def _bigrams(words: Column) -> Column:
    return transform(
        indices(size(words) - 1), lambda i: concat(words[i], lit(" "), words[i + 1])
    )


def _ngrams(words: Column) -> Column:
    return concat(words, _bigrams(words))


def _log_sum_exp(logits: Column) -> Column:
    def shifted_log_sum_exp(max_logit: Column) -> Column:
        return max_logit + log(
            aggregate(logits, lit(0.0), lambda acc, logit: acc + exp(logit - max_logit))
        )

    return let(array_max(logits), shifted_log_sum_exp)


def _max_containment(templates: Column, words: Column) -> Column:
    """Return the highest fraction of any template's bigrams found in ``words``, or 0 if there are none.

    Single-word templates are matched as unigrams.
    """

    def get_template_ngrams(tokens: Column) -> Column:
        return when(size(tokens) > 1, array_distinct(_bigrams(tokens))).otherwise(
            tokens
        )

    def get_max_score(paragraph_ngrams: Column) -> Column:
        template_ngrams = transform(
            templates, lambda template: let(_tokenize(template), get_template_ngrams)
        )
        scores = transform(
            template_ngrams,
            lambda ngrams: try_divide(
                size(array_intersect(paragraph_ngrams, ngrams)), size(ngrams)
            ),
        )
        return array_max(scores)

    return coalesce(let(_ngrams(words), get_max_score), lit(0.0))


def _fit_logistic_regression(
    train_df: DataFrame, families: Mapping[str, LicenseFamily], classes: list[str]
) -> LicenseModel:
    def has_non_stop_word(ngram: Column) -> Column:
        return exists(split(ngram, " "), lambda word: ~word.isin(*_STOP_WORDS))

    # Build the vocabulary from legal wording only, so context prose can lower weights but cannot be memorized.
    ngrams_df = train_df.select(
        explode(let(_tokenize(col("wording")), _ngrams)).alias("ngram")
    ).distinct()
    vocabulary = sorted(
        row.ngram for row in ngrams_df.filter(has_non_stop_word(col("ngram"))).collect()
    )
    labeled_df = train_df.select("label", _ngrams(col("words")).alias("ngrams"))
    features_df = CountVectorizerModel.from_vocabulary(
        vocabulary, "ngrams", "features", binary=True
    ).transform(labeled_df)
    estimator = LogisticRegression(
        family="multinomial",
        regParam=1e-4,
        elasticNetParam=0.5,
        standardization=False,
        maxIter=60,
        tol=1e-4,
    )
    lr_model = estimator.fit(features_df)
    ngram_coefficients = zip(
        vocabulary, lr_model.coefficientMatrix.toArray().T.tolist(), strict=True
    )
    weights = {ngram: values for ngram, values in ngram_coefficients if any(values)}
    return LicenseModel(
        families, classes, lr_model.interceptVector.toArray().tolist(), weights
    )


def _fit_calibration(holdout_df: DataFrame, model: LicenseModel) -> tuple[float, float]:
    """Grid search for the temperature and unknown-class offset that minimize log loss on ``holdout_df``."""
    unknown_index = model.classes.index(UNKNOWN)
    param_grid = [
        dict(temperature=t, offset=offset)
        for t, offset in product(_TEMPERATURES, _UNKNOWN_OFFSETS)
    ]
    trials_df = holdout_df.select(
        "label", model.logits(col("words")).alias("logits")
    ).select(
        "*",
        inline(
            nested_literal(
                param_grid, "array<struct<temperature: double, offset: double>>"
            )
        ),
    )
    calibrated_logits = transform(
        "logits",
        lambda logit, i: logit / col("temperature")
        + when(i == unknown_index, col("offset")).otherwise(0.0),
    )
    loss = let(
        calibrated_logits, lambda logits: _log_sum_exp(logits) - logits[col("label")]
    )
    losses_df = trials_df.groupBy("temperature", "offset").agg(avg(loss).alias("loss"))
    _, temperature, offset = min(
        losses_df.select("loss", "temperature", "offset").collect()
    )
    return temperature, offset
