"""Split texts into passages and extract a fixed-length feature vector for each."""

from collections.abc import Iterator

import numpy as np

from wakeline.llm.batches import CHUNK_BYTES, iter_chunks

PASSAGE_BYTES = 512
_WORD_BITS = 9
_BYTE_VALUES = 256
# Repeated unigrams are counted within a passage, and repeated trigrams within a text.
_REPEAT_LENGTHS = (1, 3)

WORD_FEATURES = 1 << _WORD_BITS
FEATURES = WORD_FEATURES + _BYTE_VALUES + len(_REPEAT_LENGTHS) + 3

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Enough bits to index every passage in a chunk.
_PASSAGE_BITS = np.uint64(14)


def passage_counts(texts: list[bytes]) -> np.ndarray:
    """Return the number of passages in each text. An empty text has one empty passage."""
    return np.array([-(-len(text) // PASSAGE_BYTES) or 1 for text in texts], np.int64)


def passage_features(texts: list[bytes]) -> Iterator[np.ndarray]:
    """Return the feature vectors for all passages in ``texts``, in order, in batches of bounded size.

    Each vector holds hashed word frequencies and byte frequencies, which capture vocabulary, case and symbols,
    followed by repetition and length metrics. Very long texts are split into segments, and repeats are counted within
    each segment.
    """
    segments = (
        text[start : start + CHUNK_BYTES]
        for text in texts
        for start in range(0, len(text) or 1, CHUNK_BYTES)
    )
    return map(_extract_features, iter_chunks(segments))


def _extract_features(texts: list[bytes]) -> np.ndarray:
    counts = passage_counts(texts)
    text_ids = np.repeat(np.arange(len(texts)), counts)
    # Split each text evenly, including its trailing line feed, to avoid a short final passage in long texts.
    text_sizes = np.array([len(text) + 1 for text in texts])[text_ids]
    index_in_text = np.arange(len(text_ids)) - (np.cumsum(counts) - counts)[text_ids]
    passage_sizes = (
        text_sizes * (index_in_text + 1) // counts[text_ids]
        - text_sizes * index_in_text // counts[text_ids]
    )
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    byte_passage_ids = np.repeat(np.arange(len(passage_sizes)), passage_sizes)

    word_starts, word_hashes = _hash_words(data)
    word_passage_ids = byte_passage_ids[word_starts]
    word_counts = np.maximum(
        np.bincount(word_passage_ids, minlength=len(passage_sizes)), 1
    )

    def compute_frequencies(
        passage_ids: np.ndarray, values: np.ndarray, num_bins: int, totals: np.ndarray
    ) -> np.ndarray:
        histogram = np.bincount(
            passage_ids * num_bins + values, minlength=len(passage_sizes) * num_bins
        ).reshape(-1, num_bins)
        return np.sqrt(
            histogram.astype(np.float32) / totals[:, None].astype(np.float32)
        )

    def compute_word_ratio(passage_ids: np.ndarray) -> np.ndarray:
        return np.bincount(passage_ids, minlength=len(passage_sizes)) / word_counts

    scopes = (word_passage_ids, text_ids[word_passage_ids])
    adjacent_repeats = word_passage_ids[1:][
        (word_hashes[1:] == word_hashes[:-1])
        & (word_passage_ids[1:] == word_passage_ids[:-1])
    ]
    metrics = [
        *(
            compute_word_ratio(
                _find_repeated_ngrams(word_hashes, n, scope, word_passage_ids)
            )
            for n, scope in zip(_REPEAT_LENGTHS, scopes, strict=True)
        ),
        compute_word_ratio(adjacent_repeats),
        np.log(passage_sizes) / np.log(PASSAGE_BYTES),
        np.log(passage_sizes / word_counts) / np.log(PASSAGE_BYTES),
    ]
    buckets = (word_hashes >> np.uint64(64 - _WORD_BITS)).view(np.int64)
    return np.hstack(
        [
            compute_frequencies(word_passage_ids, buckets, WORD_FEATURES, word_counts),
            compute_frequencies(byte_passage_ids, data, _BYTE_VALUES, passage_sizes),
            np.array(metrics, np.float32).T,
        ]
    )


def _hash_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and hash of each word, where a word is a run of bytes above ASCII space.

    The hash is derived from the sum of the word's hashed byte pairs.
    """
    is_word_byte = data > ord(" ")
    codes = np.concatenate(
        [[0], data * is_word_byte], dtype=np.uint32, casting="unsafe"
    )
    word_starts = np.flatnonzero(is_word_byte & (codes[:-1] == 0))
    pair_hashes = ((codes[:-1] << 8 | codes[1:]) * is_word_byte) * np.uint32(0x9E3779B1)
    pair_hashes = (pair_hashes ^ pair_hashes >> 15) * np.uint32(0x85EBCA77)
    return (
        word_starts,
        np.add.reduceat(pair_hashes, word_starts, dtype=np.uint32).astype(np.uint64)
        * _HASH_MULTIPLIER,
    )


def _find_repeated_ngrams(
    word_hashes: np.ndarray, n: int, scope: np.ndarray, passage_ids: np.ndarray
) -> np.ndarray:
    """Return the passage id of each word n-gram that already occurred within the same ``scope``."""
    num_ngrams = max(len(word_hashes) - n + 1, 0)
    ngram_hashes = np.zeros(num_ngrams, np.uint64)
    for offset in range(n):
        ngram_hashes = (
            ngram_hashes ^ ngram_hashes >> np.uint64(29)
        ) * _HASH_MULTIPLIER + word_hashes[offset : offset + num_ngrams]
    # Pack the hash, scope and passage id into one integer so a plain sort groups equal n-grams, earliest first.
    packed_keys = (
        ngram_hashes >> 2 * _PASSAGE_BITS << _PASSAGE_BITS
        | scope[:num_ngrams].view(np.uint64)
    ) << _PASSAGE_BITS
    sorted_keys = np.sort(
        (packed_keys | passage_ids[:num_ngrams].view(np.uint64))[
            scope[:num_ngrams] == scope[n - 1 :]
        ]
    )
    repeated_keys = sorted_keys[1:][
        sorted_keys[1:] >> _PASSAGE_BITS == sorted_keys[:-1] >> _PASSAGE_BITS
    ]
    return repeated_keys.view(np.int64) & ((1 << int(_PASSAGE_BITS)) - 1)
