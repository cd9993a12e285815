"""Token files store the reference tokenizer's ids with optimal codes and round-trip exactly."""

import os
import random
import struct
import zlib
from itertools import accumulate, combinations_with_replacement
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from hireloom.llm import queries, token_files
from hireloom.llm.huffman import BitStream, HuffmanCode, compute_code_lengths
from hireloom.llm.token_files import TokenLayout, read_token_files, write_token_files
from hireloom.llm.token_shards import ShardReader
from hireloom.llm.word_bpe import WordBpe
from hireloom.llm.word_memory import WordCache
from hireloom.session import configured
from hireloom.sources import blobs
from hireloom.sources.tables import create_local_df
from tests.llm.support import documents, random_text, with_conflicting_columns
from tests.support import records, rows

SMALL_LAYOUT = TokenLayout(
    vocabulary_size=70_000, max_bits=12, block_ids=16, shard_ids=500
)
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def tokenizer_file():
    return Path(os.environ["TOKENIZER_DIR"]) / queries.WORD_TOKENIZER_FILE


def reference_token_ids(tokenizer_file, texts):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, queries.END_OF_DOCUMENT] for encoding in encodings]


def make_tokenized_df(spark, docs):
    return create_local_df(spark, docs, "doc_id bigint, token_ids array<int>")


def unpack_token_ids(result):
    sorted_rows = sorted(
        records(result), key=lambda row: (row["start"], row["n_tokens"])
    )
    return [
        (row["doc_id"], np.frombuffer(row["token_ids"], "<u4").tolist())
        for row in sorted_rows
    ]


def canonical_codes(lengths):
    codes, code, prev_length = {}, 0, 0
    for length, token in sorted(
        (length, n) for n, length in enumerate(lengths) if length
    ):
        code <<= length - prev_length
        codes[token], code, prev_length = f"{code:0{length}b}", code + 1, length
    return codes


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 3, 9, 50, 10**12]), max_size=8),
    st.integers(3, 5),
)
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    lengths = compute_code_lengths(np.array(counts, np.int64), max_bits).tolist()
    weights = sorted(filter(None, counts), reverse=True)
    candidates = combinations_with_replacement(range(1, max_bits + 1), len(weights))
    feasible = (combo for combo in candidates if sum(2.0**-bits for bits in combo) <= 1)
    assert [bool(bits) for bits in lengths] == [bool(count) for count in counts]
    assert (
        max(lengths, default=0) <= max_bits
        and sum(2.0**-bits for bits in lengths if bits) <= 1
    )
    assert np.dot(counts, lengths) == min(np.dot(weights, combo) for combo in feasible)


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 29), max_size=40), max_size=6), st.integers(1, 7)
)
def test_bit_stream_concatenates_canonical_codes(chunks, block_ids):
    code = HuffmanCode(compute_code_lengths(2 ** np.arange(30), 14))
    chunks.append([0] * (-sum(map(len, chunks)) % block_ids))
    stream = BitStream(code, block_ids)
    ids = sum(chunks, [])
    for chunk in chunks:
        stream.extend(np.array(chunk, np.uint16))
    codes = list(map(canonical_codes(code.lengths.tolist()).get, ids))
    data = b"".join(stream.pieces())
    assert "".join(f"{byte:08b}" for byte in data) == "".join(codes).ljust(
        8 * len(data), "0"
    )
    assert (
        stream.checkpoints().tolist() == [0, *accumulate(map(len, codes))][::block_ids]
    )
    assert code.decode(data, stream.checkpoints(), block_ids).tolist() == ids


def test_rejects_too_many_ids_for_max_bits():
    with pytest.raises(ValueError, match="9 ids in 3 bits"):
        compute_code_lengths(np.ones(9, np.int64), 3)


def test_edge_case_rows_round_trip_in_order_for_full_and_range_reads(spark, tmp_path):
    rng = random.Random(5)
    skewed = [int(rng.paretovariate(0.7)) % 3_000 for _ in range(10_000)]
    docs = [(n, rng.sample(skewed, n % 40 + 1)) for n in range(400)]
    docs = [
        (None, [7]),
        (-3, [69_999] * 20_000),
        *docs,
        *[(400, [1, 2])] * 50,
        (2**62, []),
    ]
    shuffled = rng.sample([*docs[:-1], (2**62, None)], len(docs))
    with configured(spark, NO_COALESCE_CONF):
        df = with_conflicting_columns(make_tokenized_df(spark, shuffled))
        manifest = rows(
            write_token_files(df, str(tmp_path), SMALL_LAYOUT), "file", "n_bytes"
        )
    assert len(manifest) > 12
    assert manifest == [
        (path.name, path.stat().st_size) for path in sorted(tmp_path.glob("*.bin"))
    ]

    full_table = read_token_files(spark, str(tmp_path)).toArrow()
    assert unpack_token_ids(full_table) == docs
    starts = [0, *accumulate(len(ids) for _, ids in docs)][:-1]
    assert sorted(full_table["start"].to_pylist()) == starts
    for min_id, max_id in ((-9, 0), (123, 170), (500, 600)):
        expected = [row for row in docs[1:] if min_id <= row[0] <= max_id]
        assert (
            unpack_token_ids(read_token_files(spark, str(tmp_path), (min_id, max_id)))
            == expected
        )


def test_corruption_is_detected_and_other_blocks_stay_readable(spark, tmp_path):
    ids = [n % 7 * (n % 3) for n in range(320)]
    write_token_files(make_tokenized_df(spark, [(1, ids)]), str(tmp_path), SMALL_LAYOUT)
    (path,) = tmp_path.glob("*.bin")
    original = path.read_bytes()
    # Deliberately corrupt the end of the file.
    path.write_bytes(original[:-20] + b"\xff" * 20)
    with blobs.open_file(path.as_uri()) as file:
        shard = ShardReader(file)
        assert shard.ids(5, 200).tolist() == ids[5:200]
        with pytest.raises(ValueError, match="checkpoint"):
            shard.ids(0, 320)
    path.write_bytes(original[:-20])
    with blobs.open_file(path.as_uri()) as file, pytest.raises(
        ValueError, match="cut short"
    ):
        ShardReader(file)


def test_write_can_be_retried_after_interruption_but_not_completion(
    spark, tmp_path, monkeypatch
):
    def interrupt(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(token_files.files, "rename", interrupt)
        write_token_files(
            make_tokenized_df(spark, [(1, [4]), (2, [5])]), str(tmp_path), SMALL_LAYOUT
        )
    write_token_files(
        make_tokenized_df(spark, [(1, [3, 3])]), str(tmp_path), SMALL_LAYOUT
    )
    assert unpack_token_ids(read_token_files(spark, str(tmp_path))) == [(1, [3, 3])]
    with pytest.raises(FileExistsError):
        write_token_files(make_tokenized_df(spark, []), str(tmp_path), SMALL_LAYOUT)


@pytest.mark.parametrize("lists", [[], [(1, [])]])
def test_corpus_without_tokens_round_trips(spark, tmp_path, lists):
    write_token_files(make_tokenized_df(spark, lists), str(tmp_path), SMALL_LAYOUT)
    assert unpack_token_ids(read_token_files(spark, str(tmp_path))) == lists


@pytest.mark.parametrize("token", [None, -1, 70_000])
def test_rejects_out_of_vocabulary_id(spark, token):
    with pytest.raises(PythonException, match="not below 70000"):
        token_files.count_token_ids(
            make_tokenized_df(spark, [(1, [3, token])]), SMALL_LAYOUT.vocabulary_size
        )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([b"a", b"a\0", b"b", b"x" * 23, b"x" * 24, b"x" * 25]))
    )
)
def test_word_cache_returns_correct_values_on_slot_collisions(batches):
    def encode_words(words):
        return pa.array(
            [b"%d %s" % (len(w), w[:2]) for w in words.to_pylist()], pa.binary()
        )

    cache = WordCache(encode_words, slot_bits=1)
    for words in (pa.array(batch, pa.binary()) for batch in batches):
        assert cache.answers(words) == encode_words(words)


def test_cached_word_encoding_matches_full_text_encoding(spark, tokenizer_file):
    rng = random.Random(6)
    fragments = [
        *"aZ'.,!9_ \t\n\x0b\x1c\x85\xa0\u2003\u0301\u0338ΣİßǅK각😀<>=\0",
        "'s",
        "'RE",
    ]
    fragments += ["e\u0301", "</w>", "\u1100\u1161", "\u0958", "don't", "<|ENDOFTEXT|>"]
    texts = ["".join(rng.choices(fragments, k=n % 25)) for n in range(4_000)]
    texts += [
        None,
        "",
        " ",
        "an <|endoftext|> inside",
        "ab" * 20_000,
        random_text(60_000, 1),
    ] * 2
    df = with_conflicting_columns(documents(spark, texts))
    encoded_df = WordBpe(spark, tokenizer_file).encode(
        df, end_id=queries.END_OF_DOCUMENT
    )
    packed = sorted(rows(encoded_df, "doc_id", "token_ids"))
    actual = [np.frombuffer(ids, "<u2").tolist() for _, ids in packed]
    assert actual == reference_token_ids(tokenizer_file, texts)


def test_rejects_whitespace_preserving_tokenizer(spark, tokenizer_file):
    with pytest.raises(ValueError, match="one by one"):
        WordBpe(spark, tokenizer_file.with_name("byte_bpe_50k.json"))


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_query_matches_reference_implementation(
    spark, example_data, tokenizer_file, data
):
    data_dir = example_data(data)
    doc_ids, texts = zip(
        *sorted(rows(f"{data_dir}/documents.parquet", "doc_id", "text"))
    )
    expected, start = [], 0
    for doc_id, ids in zip(
        doc_ids, reference_token_ids(tokenizer_file, texts), strict=True
    ):
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        start += len(ids)
    assert sorted(rows(queries.query_stored_token_ids(spark, data_dir))) == expected
