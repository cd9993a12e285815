"""Test that chunked BPE encoding matches unchunked encoding and decodes to the original bytes."""

import base64
import hashlib
import os
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from hireloom.llm import queries
from hireloom.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, encode_text
from hireloom.sources.tables import create_local_df
from tests.llm.support import documents, random_text, with_conflicting_columns
from tests.support import collect_by_key, executed_plan, records

TEXT_FRAGMENTS = [
    "it",
    "'s",
    "'",
    "ll",
    " ",
    "  ",
    "\n",
    "\x1c",
    "\x85",
    "\xa0",
    "\N{EM SPACE}",
    "7",
    "½",
]
TEXT_FRAGMENTS += [
    ".",
    "_",
    "é",
    "e\N{COMBINING ACUTE ACCENT}",
    "字",
    "。",
    "😀",
    "<|endoftext|>",
    " " * 1_000,
]


@pytest.fixture(scope="module")
def rank_file():
    return Path(os.environ["TOKENIZER_DIR"]) / queries.RANK_FILE


@pytest.fixture(scope="module")
def ranks(rank_file):
    return rank_file.read_bytes()


@pytest.fixture(scope="module")
def at_once(ranks):
    token_ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, ranks.splitlines())
    }
    reference_encoding = tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=token_ranks, special_tokens={}
    )
    return reference_encoding.encode_ordinary


@settings(max_examples=1_000, deadline=None)
@given(
    text=st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join) | st.text()
)
def test_chunking_at_every_safe_boundary_preserves_tokens(ranks, at_once, text):
    assert encode_text(text, ranks, chunk_chars=1) == at_once(text)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_query_matches_unchunked_encoding(spark, example_data, at_once, data):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = {}
    for row in records(f"{example_data(data)}/documents.parquet"):
        token_ids = at_once(text := row["text"] or "")
        expected[row["doc_id"]] = (
            len(token_ids),
            sha256(",".join(map(str, token_ids))),
            sha256(text),
        )
    result_df = queries.query_token_round_trip(spark, example_data(data))
    assert collect_by_key(result_df, *result_df.columns) == expected
    assert executed_plan(result_df).count("encode_batch(") == 1


def test_round_trips_edge_case_and_long_texts(spark, rank_file):
    texts = [
        None,
        "",
        "\0",
        "same",
        "same",
        random_text(200_000, 1),
        " " * 2_000_000 + "a",
        "a" * 10**6,
    ]
    df = with_conflicting_columns(documents(spark, [(None, text) for text in texts]))
    tokenizer = ByteBpe(spark, rank_file)
    decoded_df = tokenizer.decode(
        tokenizer.encode(df.selectExpr("*", "1 AS token_ids"))
    )
    decoded = [row["decoded"] for row in records(decoded_df.select("decoded"))]
    assert decoded == [(text or "").encode() for text in texts]
    output_columns = ("token_ids", "decoded")
    assert records(tokenizer.round_trip(df).select(*output_columns)) == records(
        decoded_df.select(*output_columns)
    )
    assert tokenizer.decode(tokenizer.encode(documents(spark, []))).isEmpty()


def test_partial_character_decodes_to_raw_bytes(spark, rank_file, at_once):
    tokens_df = create_local_df(
        spark, [(at_once("𓀀")[:1],), (None,)], "token_ids array<int>"
    )
    partial_bytes, null_result = (
        row["decoded"] for row in records(ByteBpe(spark, rank_file).decode(tokens_df))
    )
    assert "𓀀".encode().startswith(partial_bytes) and 0 < len(partial_bytes) < 4
    assert null_result == b""
