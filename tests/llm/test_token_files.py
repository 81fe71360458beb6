import struct
import zlib
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from alertloom.llm.corpus import vocabulary_file
from alertloom.llm.encoder import Encoder
from alertloom.llm.token_files import (
    TOKENIZER_FILE,
    StorageLayout,
    TokenFiles,
    write_token_files,
)
from tests.llm.corpora import (
    to_sorted_tuples,
    documents,
    make_edge_case_rows,
    random_text,
    read_sample_rows,
)


def encode_with_reference_tokenizer(texts, name=TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(vocabulary_file(name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


@pytest.fixture(autouse=True)
def several_shards(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(scope="module")
def encoder():
    return Encoder.load(vocabulary_file(TOKENIZER_FILE), by_word=True)


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.text(st.characters(max_codepoint=0x600) | st.sampled_from("aS't.,$1 \n")),
        min_size=1,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoder, texts):
    token_ids, offsets = encoder.encode(pa.array(texts))
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        token_ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ] == expected


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="by word"):
        Encoder.load(vocabulary_file("byte_bpe_50k.json"), by_word=True)


@pytest.mark.parametrize(
    "name, by_word", [(TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_rows_match_reference_tokenizer(spark, tmp_path, name, by_word):
    rows = make_edge_case_rows(20_000)
    encoder = Encoder.load(vocabulary_file(name), by_word)
    token_files = TokenFiles.write(documents(spark, rows), str(tmp_path), encoder)
    actual = token_files.documents().orderBy("start").collect()
    doc_ids, texts = zip(*rows)
    expected = zip(doc_ids, encode_with_reference_tokenizer(texts, name))
    assert to_sorted_tuples(
        (row.doc_id, row.ids) for row in actual
    ) == to_sorted_tuples(expected)
    assert [row.doc_id for row in actual] == [
        None,
        *sorted(n for n in doc_ids if n is not None),
    ]
    assert [row.start + row.n_tokens for row in actual] == [
        *accumulate(len(r.ids) for r in actual)
    ]


@pytest.mark.parametrize(
    "delta, encoding", [(False, "DICTIONARY"), (True, "DELTA_BINARY_PACKED")]
)
def test_files_use_configured_layout_and_support_selective_reads(
    spark, tmp_path, delta, encoding
):
    texts = [random_text(n, 100) for n in range(600)]
    layout = StorageLayout(
        delta, row_group_bytes=32 << 10, page_bytes=4 << 10, page_rows=8
    )
    encoder = Encoder.load(vocabulary_file(TOKENIZER_FILE), by_word=True)
    docs = documents(spark, list(enumerate(texts)))
    token_files = TokenFiles.write(docs, str(tmp_path), encoder, layout=layout)

    paths = sorted(Path(tmp_path, "tokens").glob("*.parquet"))
    assert len(paths) == 3
    assert pq.read_table(paths)["doc_id"].to_pylist() == list(range(600))
    metadata = pq.read_metadata(paths[0])
    ids_column = metadata.row_group(0).column(4)
    assert (
        metadata.num_row_groups > 1
        and ids_column.has_column_index
        and ids_column.has_offset_index
    )
    assert any(encoding in column_encoding for column_encoding in ids_column.encodings)

    token_stream = [
        token
        for doc_tokens in encode_with_reference_tokenizer(texts)
        for token in doc_tokens
    ]
    num_tokens = len(token_stream)
    for start, stop in [
        (0, 1),
        (5, 5),
        (1000, num_tokens - 9),
        (num_tokens - 3, num_tokens + 9),
    ]:
        rows = token_files.token_range(start, stop).orderBy("start").collect()
        assert [token for row in rows for token in row.ids] == token_stream[start:stop]
    plan = (
        token_files.documents()
        .where("doc_id = 7")
        .drop("ids")
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert "EqualTo(doc_id,7)" in plan.toString() and "ids:array" not in plan.toString()


def test_handles_empty_corpus(spark, tmp_path):
    encoder = Encoder.load(vocabulary_file(TOKENIZER_FILE), by_word=True)
    token_files = TokenFiles.write(documents(spark, []), str(tmp_path), encoder)
    assert (
        token_files.documents().count() == token_files.token_range(0, 10).count() == 0
    )


def test_sample_corpus_matches_reference_tokenizer(spark, corpus_dir):
    doc_ids, texts = zip(
        *sorted((row["doc_id"], row["text"]) for row in read_sample_rows(corpus_dir))
    )
    token_ids = encode_with_reference_tokenizer(texts)
    checksums = (
        zlib.crc32(struct.pack(f"<{len(doc_tokens)}I", *doc_tokens))
        for doc_tokens in token_ids
    )
    expected = zip(
        doc_ids,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        checksums,
    )
    assert to_sorted_tuples(
        write_token_files(spark, corpus_dir).collect()
    ) == to_sorted_tuples(expected)
