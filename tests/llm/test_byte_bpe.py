import hashlib
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from alertloom.llm.byte_bpe import RANK_FILE, ByteBpe, bpe_round_trip, decode, encode
from alertloom.llm.corpus import broadcast_model, vocabulary_file
from tests.llm.corpora import (
    to_sorted_tuples,
    documents,
    make_edge_case_rows,
    read_sample_rows,
)


@pytest.fixture(scope="module")
def bpe():
    return ByteBpe.load(vocabulary_file(RANK_FILE))


@settings(deadline=None, max_examples=1000)
@given(
    text=st.text("as'l1.,!  \n\r\t\x0b\x1c\x85 é日。²😀́"), chunk_size=st.integers(1, 6)
)
def test_chunking_preserves_token_ids(bpe, text, chunk_size):
    assert bpe.encode(text, chunk_size).tolist() == bpe.splitting.encode_ordinary(text)


@pytest.mark.parametrize("unit", [" ", "\v", "ab", "日", "!"])
def test_long_text_without_split_boundary_round_trips(bpe, unit):
    text = unit * 1_100_000 + "x"
    assert bpe.decode(bpe.encode(text)) == text.encode()


def test_lookup_tables_are_built_lazily_and_cached(spark):
    tokenizer = ByteBpe.load(vocabulary_file(RANK_FILE))
    assert encode(documents(spark, [(1, "one two")]), tokenizer).first().n_tokens == 2
    assert not tokenizer.built
    get_tokenizer = broadcast_model(spark, tokenizer)
    assert get_tokenizer().splitting is get_tokenizer().splitting


def test_edge_case_rows_round_trip(spark, bpe):
    actual = decode(encode(documents(spark, make_edge_case_rows()), bpe), bpe).collect()
    texts = [(doc_id, text or "") for doc_id, text in make_edge_case_rows()]
    assert to_sorted_tuples(
        (row.doc_id, row.ids, bytes(row.decoded)) for row in actual
    ) == to_sorted_tuples(
        (doc_id, bpe.splitting.encode_ordinary(text), text.encode())
        for doc_id, text in texts
    )
    assert all(row.n_tokens == len(row.ids) for row in actual)


def test_decode_returns_raw_bytes_or_null(spark, bpe):
    lead_byte_id = bpe.splitting.encode_single_token(b"\xf0")
    df = spark.createDataFrame(
        [([lead_byte_id],), (None,), ([10**6],), ([None],)], "ids array<int>"
    )
    assert [row.decoded for row in decode(df, bpe).collect()] == [
        b"\xf0",
        b"",
        None,
        None,
    ]


def test_empty_input(spark, bpe):
    assert decode(encode(documents(spark, []), bpe), bpe).collect() == []


def test_sample_corpus_matches_reference_tokenizer(spark, corpus_dir, bpe):
    def build_expected_row(row):
        ids = bpe.splitting.encode_ordinary(row["text"])
        payloads = struct.pack(f"<{len(ids)}I", *ids), row["text"].encode()
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    actual = bpe_round_trip(spark, corpus_dir).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        map(build_expected_row, read_sample_rows(corpus_dir))
    )
