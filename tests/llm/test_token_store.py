"""Round-trip tests for token IDs stored as compressed bit or byte planes."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from duskline.llm import queries
from duskline.llm.byte_tokens import ByteLevelEncoder, read_tokenizer_definition
from duskline.llm.planes import PlaneReader, PlaneWriter
from duskline.llm.token_store import read_store, write_store
from tests.llm.corpus import make_documents_df, generate_text, read_stored_rows
from tests.support import assert_same_rows, collect_rows

FRAGMENTS = [
    *"ast'é1.<|>_ \n\t\r\x1c\x85\u00a0\u2003中😀\x00",
    "  ",
    "'ll",
    "<|endoftext|>",
    "a" * 22,
    "b" * 24,
]


@pytest.fixture(scope="module")
def path():
    return queries.tokenizer_file(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def tokenizer(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def cramped_encoder(path):
    """Return an encoder whose cache is small enough to force frequent evictions and resets."""
    return ByteLevelEncoder(read_tokenizer_definition(path), slots=16, pool_size=400)


def encode_plane_file(ids, block_ids, plane_bits):
    sink = pa.BufferOutputStream()
    writer = PlaneWriter(sink, block_ids, plane_bits)
    for chunk in np.array_split(np.array(ids, np.uint32), 3):
        writer.append(pa.array([None], pa.int64()), chunk, np.array([len(chunk)]))
    writer.finish()
    return sink.getvalue().to_pybytes()


@settings(max_examples=1_500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_cached_encoding_matches_reference_tokenizer(cramped_encoder, tokenizer, texts):
    ids, offsets = cramped_encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


@given(
    st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 3)),
    st.integers(1, 9),
    st.sampled_from([1, 8]),
    st.data(),
)
def test_plane_file_round_trips_any_range(ids, block_ids, plane_bits, data):
    reader = PlaneReader(pa.BufferReader(encode_plane_file(ids, block_ids, plane_bits)))
    start, end = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert reader.ids(start, end).tolist() == ids[start:end]
    assert reader.ids(0, reader.counts.sum()).tolist() == ids


def test_detects_truncated_and_corrupted_files():
    content = encode_plane_file(range(1_000), 1_000, 8)
    with pytest.raises(ValueError, match="not a complete file"):
        PlaneReader(pa.BufferReader(content[:-1]))
    # Deliberately corrupt one byte.
    corrupted = content[:100] + bytes([content[100] ^ 1]) + content[101:]
    with pytest.raises(zstandard.ZstdError):
        PlaneReader(pa.BufferReader(corrupted)).ids(0, 1_000)


def test_stored_ids_match_reference_tokenizer_in_doc_id_order(
    spark, corpus_dir, tokenizer
):
    result = sorted(
        collect_rows(queries.stored_token_ids(spark, corpus_dir)),
        key=lambda row: row[1],
    )
    expected = []
    for doc_id, text in read_stored_rows(corpus_dir):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append((doc_id, len(ids), zlib.crc32(np.array(ids, "<u4"))))
    assert_same_rows([(doc_id, n, crc) for doc_id, _, n, crc in result], expected)
    doc_ids, starts, counts, _ = map(list, zip(*result, strict=True))
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]
    assert starts == [0, *np.cumsum(counts)[:-1]]


def test_reads_range_across_multiple_shards(spark, path, tokenizer, tmp_path):
    rows = [(i, generate_text(90_000 if i % 4 == 0 else 50, i % 5)) for i in range(40)]
    store_dir = str(tmp_path / "a store")
    manifest_df = write_store(
        make_documents_df(spark, rows),
        path,
        store_dir,
        50_256,
        plane_bits=1,
        block_ids=999,
        shard_ids=1,
    )
    doc_offsets = {
        doc_id: start
        for doc_id, start in collect_rows(
            read_store(spark, store_dir)["doc_id", "start"]
        )
    }
    range_rows = collect_rows(
        read_store(spark, store_dir, doc_offsets[12] + 1, doc_offsets[20])[
            "doc_id", "token_ids"
        ]
    )
    assert manifest_df.count() > 2 and len(doc_offsets) == 40
    assert {
        doc_id: tokenizer.decode(np.frombuffer(ids, "<u4"))
        for doc_id, ids in range_rows
    } == dict(rows[13:20])
    with pytest.raises(FileExistsError):
        write_store(make_documents_df(spark, rows), path, store_dir, 0)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer_definition(queries.tokenizer_file(queries.WORD_TOKENIZER))
