"""Tests for byte-level BPE: parity with tiktoken and lossless round trips."""

import sys
from hashlib import sha256
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from shopsignals.llm.batches import unpack_binary_array
from shopsignals.llm.bpe import Encoder, decode, encode, load_ranks
from shopsignals.llm.merging import build_merge_table
from shopsignals.llm.pretokenizer import Pretokenizer
from shopsignals.llm.queries import read_table, token_round_trip
from tests.builders import make_df
from tests.checking import assert_rows_equal, get_executed_plan, collect_rows
from tests.llm.corpora import documents, generate_prose

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANKS = load_ranks()
REFERENCE_ENCODER = tiktoken.Encoding(
    "test", pat_str=PATTERN, mergeable_ranks=RANKS, special_tokens={}
)
PRETOKENIZER = Pretokenizer()
ENCODER = Encoder(RANKS, build_merge_table(RANKS), PRETOKENIZER)

tricky_texts = st.text("''  \n\t\xa0\x1c\x85strevmldS1²é中!.\u0301🙂", max_size=14)
syllables = st.sampled_from(["a", "aa", "ab", "the", "ing", "é"])
long_runs = st.lists(syllables, max_size=60).map("".join)


def encode_texts(texts):
    ids, _, offsets = ENCODER.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@settings(max_examples=1000, deadline=None)
@given(st.lists(tricky_texts, max_size=6))
def test_pretokenizer_matches_reference_regex(texts):
    data, offsets = unpack_binary_array(pa.array(texts, pa.string()))
    piece_offsets = PRETOKENIZER.piece_offsets(data, offsets)
    pieces = [bytes(data[start:end]).decode() for start, end in pairwise(piece_offsets)]
    assert pieces == [piece for text in texts for piece in regex.findall(PATTERN, text)]


@settings(max_examples=200, deadline=None)
@given(st.lists(tricky_texts | long_runs | st.text(), max_size=6))
def test_token_ids_match_tiktoken(texts):
    assert encode_texts(texts) == list(map(REFERENCE_ENCODER.encode_ordinary, texts))


def test_character_classes_match_tiktoken_for_all_code_points():
    """tiktoken drops unmatched text, so encoding all code points yields each class's members."""
    all_chars = "".join(
        chr(n) for n in range(sys.maxunicode + 1) if not 0xD800 <= n < 0xE000
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    for pattern in (r"\p{L}", r"\p{N}", r"\s", r"[^\s\p{L}\p{N}]"):
        matcher = tiktoken.Encoding(
            "class", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        matched_bytes = bytes(matcher.encode_ordinary(all_chars))
        piece_offsets = PRETOKENIZER.piece_offsets(
            *unpack_binary_array(pa.array([matched_bytes]))
        )
        assert piece_offsets.tolist() == [0, len(matched_bytes)]


@pytest.mark.parametrize("packed", [False, True])
def test_round_trip_with_offsets(spark, packed):
    texts = [
        None,
        "",
        "it's <|endoftext|>  🙂\r\n",
        "same",
        "same",
        "ab" * 20_000,
        generate_prose(1, 250_000),
    ]
    rows = [(i or None, text, "old", "old", 7) for i, text in enumerate(texts)]
    docs_df = make_df(
        spark,
        "doc_id int, text string, token_ids string, decoded string, kept int",
        rows,
    )
    result_df = decode(encode(docs_df, RANKS, packed=packed), RANKS)
    assert "Exchange" not in get_executed_plan(result_df)
    actual = collect_rows(result_df)
    assert len(actual) == len(texts)
    for doc_id, passthrough, n_tokens, ids, offsets, decoded in actual:
        text = texts[doc_id or 0] or ""
        if packed:
            ids, offsets = (
                np.frombuffer(value, "<u4").tolist() for value in (ids, offsets)
            )
        assert ids == REFERENCE_ENCODER.encode_ordinary(text)
        assert (passthrough, n_tokens, decoded) == (7, len(ids), text.encode())
        assert (
            offsets
            == [0, *accumulate(map(len, REFERENCE_ENCODER.decode_tokens_bytes(ids)))][
                :-1
            ]
        )


def test_invalid_utf8_is_replaced_and_invalid_ids_decode_to_null(spark):
    # These bytes and ids are corrupted on purpose.
    invalid_df = spark.sql("SELECT string(X'61FF') AS text")
    assert_rows_equal(
        decode(encode(invalid_df, RANKS), RANKS).select("decoded"),
        [("a\ufffd".encode(),)],
    )
    token_id_rows = [([RANKS[b"a"]],), (None,), ([None],), ([-1],), ([5, 10**9],)]
    decoded_df = decode(
        make_df(spark, "token_ids array<int>", token_id_rows).coalesce(1), RANKS
    )
    assert_rows_equal(decoded_df.select("decoded"), [(b"a",)] + [(None,)] * 4)
    decoded_df = decode(
        make_df(spark, "token_ids binary", [(b"abc",), (None,), (b"",)]).coalesce(1),
        RANKS,
    )
    assert_rows_equal(decoded_df.select("decoded"), [(None,), (None,), (b"",)])


def test_verify_flags_lossy_encoding(spark):
    # Deliberately invalid: two bytes share a token id.
    ambiguous_ranks = {bytes([byte]): byte for byte in range(256)} | {b"b": ord("a")}
    encoded_df = encode(
        documents(spark, ["a", "b", None]), ambiguous_ranks, verify=True
    )
    assert_rows_equal(
        encoded_df.select("doc_id", "lossless"), enumerate([False, True, True])
    )


def test_handles_empty_input(spark):
    assert_rows_equal(decode(encode(documents(spark, []), RANKS), RANKS), [])


def test_sample_corpus_round_trip(spark, sample_corpus):
    docs_df = read_table(spark, sample_corpus, "documents")
    expected = []
    for doc_id, text in collect_rows(docs_df.select("doc_id", "text")):
        ids = np.array(REFERENCE_ENCODER.encode_ordinary(text), "<u4")
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(ids).hexdigest(),
                sha256(text.encode()).hexdigest(),
            )
        )
    assert_rows_equal(token_round_trip(spark, sample_corpus), expected)
