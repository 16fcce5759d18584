"""Apply NumPy functions to a text column in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit

from wakeline.functions.columns import Operand, as_column

# Sized so that arrays with one element per byte of a chunk fit in the CPU cache.
CHUNK_BYTES = 1 << 18
# Per-row overhead, so that chunks of empty texts are also bounded.
_ROW_BYTES = 128

ChunkFunction = Callable[[list[bytes]], pa.Array]


def encode_utf8(text: Operand) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return coalesce(as_column(text).cast("string"), lit("")).cast("binary")


def iter_chunks(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    """Yield chunks of texts in order, flushing each once it reaches ``CHUNK_BYTES``. Texts are never split."""
    chunk, size = [], 0
    for text in texts:
        chunk.append(text)
        size += len(text) + _ROW_BYTES
        if size >= CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def iter_binary_values(array: pa.Array) -> Iterator[bytes]:
    """Iterate over an Arrow binary array, copying one value at a time."""
    return (value.as_py() for value in array)


def map_texts(
    text: Operand, make_chunk_fn: Callable[[], ChunkFunction], result_type: str
) -> Column:
    """Compute one result per text with an Arrow UDF.

    Each task calls ``make_chunk_fn`` once and applies the returned function to each chunk of UTF-8 texts.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunk_fn = make_chunk_fn()
        for batch in batches:
            yield from map(chunk_fn, iter_chunks(iter_binary_values(batch)))

    return arrow_udf(process_batches, result_type)(encode_utf8(text))
