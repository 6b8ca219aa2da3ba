"""Tests that BPE encoding matches the tokenizers library and that decoding restores the text."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pingrid.llm import bpe, queries
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import DOCUMENTS_SCHEMA, make_df, generate_prose

# Synthetic fragments that exercise pre-tokenization boundaries.
EDGE_CASE_STRINGS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\r\n",
    "\x1c",
    "\x85",
    "\xa0",
    " ",
    "　",
    "'s",
    "'ll",
    "'",
]
EDGE_CASE_STRINGS += [
    "a",
    "The",
    "é",
    "é",
    "字",
    "7",
    "²",
    "!",
    "😀",
    "\x00",
    "࢏",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module", params=[bpe.Encoder, bpe.TiktokenEncoder])
def encoder(request):
    """Build an encoder with a word cache small enough to force frequent evictions."""
    return request.param(
        bpe.resolve_vocabulary_path().read_text(encoding="utf-8"), remembered_words=40
    )


def encode_to_ids(encoder, texts):
    packed = encoder.encode(pa.array(texts, pa.string())).to_pylist()
    return [np.frombuffer(ids, "<u4").tolist() for ids in packed]


def expected_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_STRINGS)).map("".join)
    )
)
def test_encoding_matches_reference_for_arbitrary_batches(encoder, tokenizer, texts):
    assert encode_to_ids(encoder, texts) == [
        expected_token_ids(tokenizer, text) for text in texts
    ]


def test_encoding_matches_reference_for_entire_vocabulary(encoder, tokenizer):
    texts = tokenizer.decode_batch(
        [[token_id] for token_id in range(tokenizer.get_vocab_size())]
    )
    encodings = tokenizer.encode_batch(texts, add_special_tokens=False)
    assert encode_to_ids(encoder, texts) == [encoding.ids for encoding in encodings]


def test_equal_rank_pairs_merge_left_to_right_in_long_pretokens(encoder, tokenizer):
    texts = ["a" * 200_001, "ab" * 5_000, " " * 999 + "x", "=" * 1_025]
    assert encode_to_ids(encoder, texts) == [
        expected_token_ids(tokenizer, text) for text in texts
    ]


def test_round_trip_handles_edge_cases_and_preserves_other_columns(spark, tokenizer):
    long_text = generate_prose(random.Random(0), 300_000)
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (4, "a<|endoftext|> b"),
        (5, long_text),
    ]
    rows += [(6, "twin")] * 2
    conflicting_columns = ("1 AS ids", "2 AS decoded", "3 AS `a.b`")
    documents_df = make_df(spark, DOCUMENTS_SCHEMA, rows).selectExpr(
        "*", *conflicting_columns
    )
    decoded_df = bpe.decode_ids(bpe.encode_texts(documents_df))
    assert decoded_df.columns == documents_df.columns
    assert_same_rows(
        decoded_df.select("doc_id", bpe.unpack_token_ids("ids"), "decoded", "`a.b`"),
        [
            (doc_id, expected_token_ids(tokenizer, text), text or "", 3)
            for doc_id, text in rows
        ],
    )
    assert (
        bpe.decode_ids(bpe.encode_texts(documents_df.filter("doc_id < 0"))).collect()
        == []
    )


def test_decoding_matches_reference_for_truncated_utf8_and_unknown_ids(
    spark, tokenizer
):
    id_lists = [expected_token_ids(tokenizer, "x😀")[:-1], [64, 99_999, 65], []]
    rows = [(np.array(ids, "<u4").tobytes(),) for ids in id_lists] + [(None,)]
    decoded_df = bpe.decode_ids(
        make_df(spark, pa.schema({"ids": pa.binary()}), rows)
    ).select("decoded")
    assert_same_rows(
        decoded_df, [(tokenizer.decode(ids, False),) for ids in [*id_lists, []]]
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode_texts(
            make_df(spark, DOCUMENTS_SCHEMA, []),
            bpe.resolve_vocabulary_path("word_bpe_49k.json"),
        )


def test_round_trip_query_hashes_every_sample_document(
    spark, tokenizer, blank_sample_dir
):
    expected = []
    for doc_id, text in collect_rows(
        queries.read_table(spark, blank_sample_dir, "documents").fillna("")
    ):
        ids = np.array(expected_token_ids(tokenizer, text), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest() for data in (ids.tobytes(), text.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(queries.token_round_trip(spark, blank_sample_dir), expected)
