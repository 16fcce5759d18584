"""Corpus preprocessing pipeline: quality filtering, line and near-duplicate removal, source mixing, tokenization.

Every stage takes (spark, docs, sf_dir), where ``sf_dir`` is the input table directory, and all but the last
preserve the schema of ``docs``. ``run`` materializes each result as Parquet in the cluster's shared directory before
the next stage reads it, so losing an executor recomputes at most part of one stage.

All stages process texts of any length without truncation, return empty output for empty input, and are unaffected by
extra columns of any name. See each stage's operator for how it handles nulls, ties and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, when

from wakeline.llm.expressions import pack_row, unpack_row
from wakeline.llm.line_dedup import remove_repeated_lines
from wakeline.llm.mixing import mix_sources
from wakeline.llm.queries import (
    default_tokenizer,
    with_quality_scores,
    rotating_weights,
)
from wakeline.llm.simhash import drop_near_duplicates
from wakeline.sources.scratch import ScratchGenerations, materialize
from wakeline.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents accepted by a quality classifier trained on the ``labels`` table.

    Null and empty texts are scored like any other. If no document has a label, the result is empty.
    """
    scored_df = with_quality_scores(
        spark, pack_row(docs, doc_id="doc_id", text="text"), sf_dir
    )
    return unpack_row(scored_df.filter(col("predicted") == 1))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate three-line windows, keeping the first occurrence, and update ``n_chars``.

    Documents left blank by deduplication are dropped. Those that were already null or empty are kept.
    """
    packed_df = pack_row(docs, doc_id="doc_id", text="text").withColumn(
        "row", col("row").withField("text", lit(""))
    )
    has_removed_lines = col("removed_lines") > 0
    deduped_df = remove_repeated_lines(packed_df, window_lines=3).filter(
        ~has_removed_lines | col("text").rlike(r"\S")
    )
    n_chars = when(has_removed_lines, length("text")).otherwise(col("row.n_chars"))
    return unpack_row(deduped_df, text="text", n_chars=n_chars)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate cluster. Texts without words form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample whole documents in source schedule order, for up to three epochs. Documents without words are dropped."""
    return mix_sources(docs, rotating_weights, max_epochs=3).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``source``, byte-level BPE ``ids`` (empty for null text) and ``n_tokens`` for each row."""
    encoded_df = docs.select(
        "doc_id", "source", default_tokenizer(spark).encode("text").alias("ids")
    )
    return encoded_df.withColumn("n_tokens", size("ids").cast("bigint"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_passages),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("source_mixing", mix_to_target_weights),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's scratch tables are deleted once the next stage is materialized.
    """
    docs = read_table(spark, sf_dir, "documents")
    generations = ScratchGenerations()
    for _, stage in STAGES[:-1]:
        with generations.next():
            docs = materialize(stage(spark, docs, sf_dir))
    _, last_stage = STAGES[-1]
    return last_stage(spark, docs, sf_dir)
