import hashlib
import os
import random
import struct
from itertools import batched
from pathlib import Path

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    documents,
    edge_case_rows,
    get_physical_plan,
    table,
    with_conflicting_columns,
)
from wakeline.llm import bpe
from wakeline.llm.bpe import SPLIT_PATTERN, BytePairTokenizer, Encoder, read_ranks
from wakeline.llm.queries import RANK_FILE, default_tokenizer, token_round_trips
from wakeline.sources.tables import read_table


def load_ranks(filename):
    return read_ranks(Path(os.environ["TOKENIZER_DIR"], filename))


def build_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def build_encoder_pair(ranks):
    encoder = Encoder(sorted(ranks, key=ranks.get))
    return lambda text: encoder.encode_all([text.encode()])[
        0
    ].as_py(), build_tiktoken_encoder(ranks)


@pytest.fixture(scope="module", params=[RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def encoders(request):
    return build_encoder_pair(load_ranks(request.param))


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(st.text() | st.text("aeinst' \n\t\x1c\x85\xa0\u2003-=.0é语", max_size=80))
def test_token_ids_match_tiktoken_for_arbitrary_text(encoders, text):
    encode, reference_encode = encoders
    assert encode(text) == reference_encode(text)


def test_pretokenization_matches_tiktoken_for_all_letters_digits_and_whitespace():
    # Every byte merges with a preceding "a" or "0", so the ids show whether both are in the same pre-token.
    byte_tokens = [bytes([code]) for code in range(256)]
    tokens = [
        *byte_tokens,
        *(prefix + byte for prefix in (b"a", b"0") for byte in byte_tokens),
    ]
    encode, reference_encode = build_encoder_pair(
        {token: rank for rank, token in enumerate(tokens)}
    )
    for characters in batched(
        regex.findall(r"[\p{L}\p{N}\s]", "".join(map(chr, range(0x110000)))), 50
    ):
        text = "".join(f"a{character} 0{character} " for character in characters)
        assert encode(text) == reference_encode(text)


def test_long_pretokens_and_texts_match_tiktoken(encoders):
    encode, reference_encode = encoders
    long_word = "".join(random.Random(0).choices("etaoin", k=20_000))
    for text in [
        "a" * 20_001,
        "=" * 9_999,
        " " * 5_000 + "x",
        long_word,
        "it's " * 70_000,
    ]:
        assert encode(text) == reference_encode(text)


def test_shuffled_ranks_match_tiktoken_with_small_cache(monkeypatch):
    monkeypatch.setattr(bpe, "_MEMO_ENTRIES", 8)
    rng = random.Random(0)
    for _ in range(40):
        merged = sorted(
            {
                "".join(rng.choices("ab", k=rng.randint(2, 5))).encode()
                for _ in range(25)
            }
        )
        rng.shuffle(merged)
        encode, reference_encode = build_encoder_pair(
            {
                token: rank
                for rank, token in enumerate(
                    [*(bytes([b]) for b in range(256)), *merged]
                )
            }
        )
        for text in (
            "".join(rng.choices("ab", k=rng.randint(1, 30))) for _ in range(50)
        ):
            assert encode(text) == reference_encode(text)


def test_edge_case_rows_round_trip(spark):
    tokenizer = default_tokenizer(spark)
    docs = with_conflicting_columns(
        documents(spark, [*edge_case_rows(), (10, "<|endoftext|>")])
    )
    encoded_df = docs.withColumn("ids", tokenizer.encode("text"))
    rows = encoded_df.select(
        "text", "ids", tokenizer.decode("ids").alias("decoded")
    ).collect()
    reference_encode = build_tiktoken_encoder(load_ranks(RANK_FILE))
    assert len(rows) == len(edge_case_rows()) + 1
    assert all(
        (row.ids, row.decoded)
        == (reference_encode(row.text or ""), (row.text or "").encode())
        for row in rows
    )
    assert documents(spark, []).select(tokenizer.encode("text")).collect() == []


def test_decode_skips_null_and_unknown_ids(spark):
    ids_df = table(
        spark,
        "n int, ids array<int>",
        enumerate([None, [], [64, None, -3, 99_999, 65]]),
    )
    rows = ids_df.select("n", default_tokenizer(spark).decode("ids")).collect()
    assert sorted(map(tuple, rows)) == [(0, b""), (1, b""), (2, b"ab")]


def test_vocabulary_must_cover_all_bytes(spark):
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairTokenizer(spark, {b"a": 0})


def test_query_digests_match_tiktoken_in_single_python_pass(spark, data_root):
    sf_dir = f"{data_root}/sf0.01"
    reference_encode = build_tiktoken_encoder(load_ranks(RANK_FILE))
    expected = []
    for row in read_table(spark, sf_dir, "documents").collect():
        ids = reference_encode(row.text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), row.text.encode()
        expected.append(
            (
                row.doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    result = token_round_trips(spark, sf_dir)
    assert get_physical_plan(result).count("ArrowEvalPython") == 1
    assert sorted(map(tuple, result.collect())) == sorted(expected)
