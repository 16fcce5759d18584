"""Near-duplicate detection with SimHash: similar texts have 64-bit fingerprints with a small Hamming distance."""

import re
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from wakeline.functions.columns import Operand
from wakeline.llm.batches import CHUNK_BYTES, map_texts
from wakeline.llm.expressions import (
    document_key,
    pack_row,
    unpack_row,
    join_packed_rows,
)
from wakeline.llm.hamming import BITS, find_hamming_edges
from wakeline.operators import joins
from wakeline.operators.graphs import connected_components
from wakeline.sources.scratch import materialize

_SEED = 42
_WHITE_SPACE = re.compile(rb"\s")


def simhash(text: Operand, shingle_words: int = 4) -> Column:
    """Compute the SimHash of the full text as a signed long, by bitwise majority vote over its shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A shingle is ``shingle_words`` consecutive
    words joined by spaces, or all words if there are fewer. Every occurrence is counted and hashed with XXH64 using
    seed 42. Tied bits are 0. Null texts and texts without words have a fingerprint of zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return map_texts(
        text, lambda: partial(_compute_fingerprints, shingle_words), "bigint"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints within Hamming distance ``max_distance`` are grouped transitively, including those of texts without
    words. The minimum ignores null ids, so ``component_id`` is null only if every id in the group is null.
    Duplicate rows are preserved, other columns are ignored regardless of name, and empty input gives empty output.
    """
    grouped = _with_representative(docs, doc_id, text, shingle_words, max_distance)
    return grouped.select("key.id", "fingerprint", "representative.id").toDF(
        doc_id, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicate_groups`` group, choosing the minimum id with nulls last.

    Ties between texts with the same id are broken by text hash. All columns are preserved, regardless of name.
    """
    canonical = _with_representative(
        docs, doc_id, text, shingle_words, max_distance
    ).filter("key = representative")
    return unpack_row(
        join_packed_rows(
            canonical.select("key").distinct(),
            pack_row(docs, key=document_key(doc_id, text)),
        )
    )


def _with_representative(
    docs: DataFrame, doc_id: str, text: str, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and its group's minimum key, searching only distinct fingerprints."""
    hashed = docs.select(document_key(doc_id, text), simhash(text, shingle_words))
    hashed = materialize(hashed.toDF("key", "fingerprint"))
    fingerprints = materialize(
        hashed.groupBy("fingerprint").agg(F.min("key").alias("least"))
    )
    components = connected_components(
        find_hamming_edges(fingerprints.select("fingerprint"), max_distance)
    )
    members = fingerprints.join(
        components.toDF("fingerprint", "component").hint("merge"), "fingerprint", "left"
    )
    members = materialize(
        members.withColumn("component", coalesce("component", "fingerprint"))
    )
    representatives = members.groupBy("component").agg(
        F.min("least").alias("representative")
    )
    groups = joins.sharded_join(
        members, representatives, ["component"], shard_rows=joins.LOOKUP_SHARD_ROWS
    )
    groups = groups.select("fingerprint", "representative")
    return joins.sharded_join(
        hashed, groups, ["fingerprint"], shard_rows=joins.LOOKUP_SHARD_ROWS
    )


def _compute_fingerprints(shingle_words: int, texts: list[bytes]) -> pa.Array:
    bit_votes = np.zeros((len(texts), BITS), np.int64)
    for text_votes, text in zip(bit_votes, texts, strict=True):
        for shingles in _iter_shingles(text, shingle_words):
            hashes = np.fromiter(
                map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8"
            )
            bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(
                -1, BITS
            )
            text_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(hashes)
    return pa.array(
        np.packbits(bit_votes > 0, axis=1, bitorder="little").view("<i8").ravel()
    )


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield a text's shingles in chunks to avoid holding all the words of a large text in memory."""
    words, start, has_full_shingle = [], 0, False
    while start < len(text):
        boundary = _WHITE_SPACE.search(text, start + CHUNK_BYTES)
        stop = boundary.start() if boundary else len(text)
        words += text[start:stop].lower().split()
        if len(words) >= shingle_words:
            yield map(
                b" ".join,
                zip(*(words[offset:] for offset in range(shingle_words)), strict=False),
            )
            words, has_full_shingle = words[len(words) - shingle_words + 1 :], True
        start = stop
    if words and not has_full_shingle:
        yield iter([b" ".join(words)])
