"""Predefined corpus queries over the ``documents``, ``labels`` and ``embeddings`` tables in a data directory."""

import hashlib
import os
from collections.abc import Iterator
from itertools import cycle, pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    floor,
    length,
    lit,
    lower,
    lpad,
    transform,
    when,
)

from wakeline.llm.bpe import BytePairTokenizer, read_ranks
from wakeline.llm.languages import fit_languages, identify_languages
from wakeline.llm.licenses import fit_licenses, scan_licenses
from wakeline.llm.line_dedup import remove_repeated_lines
from wakeline.llm.mixing import Source, Weights, mix_sources
from wakeline.llm.quality import fit_quality, score_quality
from wakeline.llm.sharding import assign_shards, write_shards
from wakeline.llm.simhash import find_near_duplicate_groups
from wakeline.llm.top_k import top_inner_products
from wakeline.sources.scratch import create_scratch_folder
from wakeline.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a row to ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def language_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each document's language proportions, training on two thirds of the corpus; the rest is ``held_out``."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(1, 3)
    )
    model = fit_languages(docs.filter("not held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop(
        "text"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 inner-product neighbours of each id divisible by 20, quantizing components to steps of 1/64."""

    def quantize(component: Column) -> Column:
        value = component.cast("double")
        return when(F.abs(value) < float("inf"), floor(64 * value))

    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", transform("embedding", quantize)
    )
    return top_inner_products(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def with_quality_scores(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Score ``docs`` with a classifier trained on three quarters of the labels; the rest is ``held_out``."""
    held_out = _in_fold(2, 4)
    model = fit_quality(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return score_quality(docs, model, threshold=0.7).withColumn("held_out", held_out)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label at a threshold of 0.7."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_quality_scores(spark, docs, data_dir).select(
        "doc_id", "held_out", "score", "predicted"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its near-duplicate group.

    Uses four-word shingles and transitively groups fingerprints within a Hamming distance of four.
    """
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence families and the matching paragraphs."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return scan_licenses(docs, fit_licenses(docs)).drop("text")


def ring_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to eight shards, using the text as the shard key, and return a manifest of the output.

    The balancing policy (``law``) is ``rows``: shard row counts differ by at most one. A row's shard therefore
    depends on the other rows, so ``grown_shard`` cannot be derived from its id alone and is null.
    """
    assigned = assign_shards(
        read_table(spark, data_dir, "documents"), shards=8, key="text"
    )
    text_bytes = coalesce("text", lit("")).cast("binary")
    return write_shards(
        assigned, f"{create_scratch_folder(spark, 'shards')}/documents"
    ).select(
        "doc_id",
        (length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-line windows, keeping first occurrences, and return each document's text and removed spans."""
    return remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        window_lines=3,
    )


def default_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> BytePairTokenizer:
    """Load the tokenizer from the 50,000-token rank file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return BytePairTokenizer(
        spark, read_ranks(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    )


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    tokenizer = default_tokenizer(spark, tokenizer_dir)

    # This iterator UDF is chained to the encoder in the same Python worker, so the token ids never reach the JVM.
    @arrow_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def compute_digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            ids, decoded = (
                batch.values.to_numpy().astype("<u4"),
                tokenizer.decode_all(batch).to_pylist(),
            )
            columns = {
                "n_tokens": batch.value_lengths().cast(pa.int64()),
                "ids_sha256": [
                    hashlib.sha256(ids[a:b]).hexdigest()
                    for a, b in pairwise(batch.offsets.to_pylist())
                ],
                "decoded_sha256": [
                    hashlib.sha256(text).hexdigest() for text in decoded
                ],
            }
            yield pa.record_batch(columns).to_struct_array()

    docs = read_table(spark, data_dir, "documents")
    return docs.select(
        "doc_id", compute_digests(tokenizer.encode("text")).alias("digests")
    ).select("doc_id", "digests.*")


def rotating_weights(sources: list[Source]) -> Weights:
    """Assign the weights 1, 2, 3 to ``sources`` in round-robin order."""
    return dict(zip(sources, cycle((1, 2, 3))))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document word usage for a corpus-sized mixture capped at three epochs per source."""
    return mix_sources(
        read_table(spark, data_dir, "documents"), rotating_weights, max_epochs=3
    ).usage()
