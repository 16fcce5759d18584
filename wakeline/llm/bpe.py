"""Byte-level BPE encoding and decoding from a rank file, producing the same tokens as tiktoken.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible, meaning that
running BPE on the pair's bytes alone yields those two tokens. The encoder therefore never replays the merges of a
text. It takes the longest token that an Aho-Corasick automaton finds at each position, and backtracks to shorter ones
when adjacent tokens are incompatible. Only one compatible sequence leads to any position, so each position is visited
at most once and the running time is linear even for a million-character word.
"""

import base64
import re
from array import array
from collections.abc import Callable, Iterable, Sequence
from itertools import batched, pairwise
from pathlib import Path
from typing import Any

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from wakeline.functions.columns import Operand, as_column
from wakeline.llm.batches import CHUNK_BYTES, map_texts

# The GPT-2 pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16.0. The regex package recognises them, but tiktoken treats them as symbols.
_NEWER_LETTERS_AND_DIGITS = (
    "\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c\uab6d"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    "\U0001e6fe\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    "\U0003d000-\U0003fc3f"
)
# Check one wide range first so that most characters skip the scan of the full character class.
_NEWER_CHARACTER = re.compile(
    f"[{_NEWER_LETTERS_AND_DIGITS[0]}-\U0010ffff](?<=[{_NEWER_LETTERS_AND_DIGITS}])"
)
_NEVER_ASSIGNED = "\uffff"

# Size limit for the per-worker caches of encoded pieces and token pair compatibility: at most about 80 MB each.
_MEMO_ENTRIES = 1 << 19
_LONGEST_REMEMBERED_PIECE = 32
_NO_TOKEN = -1


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read token ranks from a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
    lines = filter(None, Path(path).read_bytes().splitlines())
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


class BytePairTokenizer:
    """BPE encoding and decoding as column expressions. A token's id is its rank, and there are no special tokens.

    The vocabulary is broadcast, so executors do not need the rank file. Rows are processed independently, without a
    shuffle: duplicate rows get identical results, empty input gives empty output, and no other column is read or
    modified, regardless of its name. Long texts are never truncated, and tied merges are applied leftmost first.
    """

    def __init__(
        self, spark: SparkSession, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
    ):
        if any(bytes([code]) not in ranks for code in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        tokens = pa.array(
            [tokens_by_id.get(rank, b"") for rank in range(max(tokens_by_id) + 1)],
            pa.binary(),
        )
        self._tokens = spark.sparkContext.broadcast(tokens)
        self._pattern = pattern
        # Workers reuse broadcast values across tasks, so this list holds one encoder and its caches per worker.
        self._encoder_of_worker = spark.sparkContext.broadcast([])

    def encode(self, text: Operand) -> Column:
        """Encode the full text as token ids, one pattern match at a time. Null and empty texts produce no ids."""
        return map_texts(text, lambda: self._encoder().encode_all, "array<int>")

    def decode(self, ids: Operand) -> Column:
        """Decode an array of token ids to bytes. Null arrays and null or unknown ids produce no bytes."""

        def decoded(id_lists: pa.Array) -> pa.Array:
            return self.decode_all(id_lists)

        return arrow_udf(decoded, "binary")(as_column(ids))

    def decode_all(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode Arrow lists of token ids like ``decode``, for code already running inside a task."""
        tokens = self._tokens.value
        ids = id_lists.flatten().fill_null(_NO_TOKEN).to_numpy()
        _, token_offsets, data = tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(tokens)))
        ).buffers()
        list_ends = np.cumsum(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        # The token bytes are already contiguous, so only the offsets of the list boundaries are needed.
        offsets = np.frombuffer(token_offsets, np.int32, len(ids) + 1)[
            np.r_[0, list_ends]
        ]
        return pa.Array.from_buffers(
            pa.binary(), len(id_lists), [None, pa.py_buffer(offsets), data]
        )

    def _encoder(self) -> "Encoder":
        encoder_cache = self._encoder_of_worker.value
        if not encoder_cache:
            encoder_cache.append(Encoder(self._tokens.value.to_pylist(), self._pattern))
        return encoder_cache[0]


class Encoder:
    """Per-worker BPE encoder. Bytes are represented as Latin-1 characters because the automaton matches strings."""

    def __init__(self, tokens: Sequence[bytes], pattern: str = SPLIT_PATTERN):
        self._splitter = regex.compile(pattern)
        self._spellings = [token.decode("latin-1") for token in tokens]
        self._lengths = [len(token) for token in tokens]
        self._ranks = {
            token_str: rank
            for rank, token_str in enumerate(self._spellings)
            if token_str
        }
        self._shorter = [
            self._longest_proper_prefix(token_str) for token_str in self._spellings
        ]
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token_str, rank in self._ranks.items():
            self._automaton.add_word(token_str, rank)
        self._automaton.make_automaton()
        self._compatible = _BoundedCache(
            lambda pair_key: self._stay_apart(*divmod(pair_key, len(tokens)))
        )
        self._encoded = _BoundedCache(
            lambda piece: array("i", self.encode_piece(piece)).tobytes(),
            is_small=lambda piece: len(piece) <= _LONGEST_REMEMBERED_PIECE,
        )

    def encode_all(self, texts: list[bytes]) -> pa.ListArray:
        """Encode each UTF-8 text as a list of token ids."""
        ids, offsets = array("i"), [0]
        for text in texts:
            for pieces in self._split(text.decode(errors="replace")):
                ids.frombytes(b"".join(map(self._encoded.__getitem__, pieces)))
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(offsets, np.asarray(ids))

    def encode_piece(self, piece: str) -> list[int]:
        """Encode one match of the split pattern as token ids."""
        latin1_piece = piece.encode().decode("latin-1")
        if latin1_piece in self._ranks:
            return [self._ranks[latin1_piece]]
        lengths = self._lengths
        prefix_ids = self._shorter
        compatible = self._compatible
        longest_matches = [_NO_TOKEN] * (len(latin1_piece) + 1)
        for end_index, token in self._automaton.iter(latin1_piece):
            longest_matches[end_index + 1 - lengths[token]] = token

        ids, position, token = [], 0, longest_matches[0]
        while position < len(latin1_piece):
            if token == _NO_TOKEN:
                rejected_token = ids.pop()
                position -= lengths[rejected_token]
                token = prefix_ids[rejected_token]
            elif not ids or compatible[ids[-1] * len(lengths) + token]:
                ids.append(token)
                position += lengths[token]
                token = longest_matches[position]
            else:
                token = prefix_ids[token]
        return ids

    def _split(self, text: str) -> Iterable[Sequence[str]]:
        """Return all matches of the split pattern in batches of bounded size."""
        masked, num_masked = _NEWER_CHARACTER.subn(_NEVER_ASSIGNED, text)
        if len(text) <= CHUNK_BYTES and not num_masked and not self._splitter.groups:
            return [self._splitter.findall(text, concurrent=False)]
        matches = self._splitter.finditer(masked, concurrent=False)
        return batched(
            (text[match.start() : match.end()] for match in matches), CHUNK_BYTES
        )

    def _longest_proper_prefix(self, token_str: str) -> int:
        prefixes = (token_str[:length] for length in range(len(token_str) - 1, 0, -1))
        return next(
            (self._ranks[prefix] for prefix in prefixes if prefix in self._ranks),
            _NO_TOKEN,
        )

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check whether merging two tokens' bytes, lowest rank and leftmost first, yields the same two tokens."""
        pair = [self._spellings[left], self._spellings[right]]
        parts = list("".join(pair))
        missing_rank = len(self._spellings)
        while len(parts) > 1:
            ranks = [
                self._ranks.get(first + second, missing_rank)
                for first, second in pairwise(parts)
            ]
            merge_idx = ranks.index(min(ranks))
            if ranks[merge_idx] == missing_rank:
                break
            parts[merge_idx : merge_idx + 2] = [parts[merge_idx] + parts[merge_idx + 1]]
        return parts == pair


class _BoundedCache(dict):
    """Cache of ``compute`` results for small keys, where a hit is a plain dict lookup.

    When full, it evicts the newest half of its entries, because frequent keys tend to be inserted early.
    """

    def __init__(
        self,
        compute: Callable[[Any], Any],
        is_small: Callable[[Any], bool] = lambda _: True,
    ):
        super().__init__()
        self._compute, self._is_small = compute, is_small

    def __missing__(self, key: Any) -> Any:
        result = self._compute(key)
        if len(self) >= _MEMO_ENTRIES:
            for _ in range(len(self) // 2):
                self.popitem()
        if self._is_small(key):
            self[key] = result
        return result
