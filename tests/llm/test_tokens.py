"""Compare token IDs with whole-text library encoding and test token store round trips."""

from __future__ import annotations

import base64
import io
import random
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import zstandard
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from tests.helpers import assert_rows, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS_BY_ID,
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    edge_case_texts,
    unpacked,
)
from tillroll.llm import byte_bpe
from tillroll.llm.queries import END_ID
from tillroll.llm.seekable import CorruptFile, SeekableReader, SeekableWriter
from tillroll.llm.token_store import fetch_tokens, read_tokens, write_tokens
from tillroll.llm.tokenizer import DocumentEncoder, vocabulary_file

many_examples = settings(
    max_examples=1500, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return DocumentEncoder(Path(tokenizer_file).read_text("utf-8"), END_ID)


@pytest.fixture(scope="module")
def whole_text_bpe(rank_file):
    lines = map(bytes.split, Path(rank_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "whole",
        pat_str=byte_bpe.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


@pytest.fixture(scope="module")
def chunking_bpe(rank_file):
    return byte_bpe.ByteBpe(Path(rank_file).read_bytes(), chunk_chars=2)


@many_examples
@given(texts=strategies.lists(edge_case_texts, min_size=1, max_size=4))
def test_per_word_encoding_matches_whole_text_encoding(encoder, plain_ids, texts):
    encoded = encoder.encode(pa.array(["skipped", *texts]).slice(1))
    assert list(map(unpacked, encoded.to_pylist())) == list(map(plain_ids, texts))


def test_other_tokenizer_types_fall_back_to_whole_text_encoding():
    path = vocabulary_file("word_bpe_49k.json")
    texts = ["It's  A\nTest, isn't it?", "", "x"]
    encoded = DocumentEncoder(Path(path).read_text("utf-8"), 7).encode(pa.array(texts))
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert list(map(unpacked, encoded.to_pylist())) == [
        [*encoding.ids, 7] for encoding in expected
    ]


@many_examples
@given(text=edge_case_texts)
def test_chunked_encoding_matches_whole_text_encoding(
    chunking_bpe, whole_text_bpe, text
):
    ids = chunking_bpe.encode(text).tolist()
    assert ids == whole_text_bpe.encode_ordinary(text)
    assert chunking_bpe.decode(ids) == text.encode()


def test_long_whitespace_run_does_not_exceed_regex_limits(chunking_bpe):
    text = "a" + " " * 1_100_000 + "b"
    assert chunking_bpe.decode(chunking_bpe.encode(text).tolist()) == text.encode()


def test_encode_decode_round_trips_every_row(
    odd_docs, no_docs, rank_file, whole_text_bpe
):
    decoded_df = byte_bpe.decode(byte_bpe.encode(odd_docs, rank_file), rank_file)
    texts = [(doc_id, text or "") for doc_id, text in EDGE_CASE_DOCUMENTS]
    assert_rows(
        decoded_df,
        [(n, whole_text_bpe.encode_ordinary(t), t.encode()) for n, t in texts],
    )
    assert byte_bpe.decode(byte_bpe.encode(no_docs, rank_file), rank_file).count() == 0


def test_decode_returns_raw_bytes_or_null(spark, rank_file, whole_text_bpe):
    partial_char_ids = whole_text_bpe.encode_ordinary("🛒")[:1]
    ids = [partial_char_ids, [], None, [1, None], [50_256], [-1], [2**40]]
    encoded_df = spark.createDataFrame(
        list(enumerate(ids)), "doc_id int, ids array<long>"
    )
    decoded = [
        value
        for _, value in sorted(rows(byte_bpe.decode(encoded_df, rank_file).drop("ids")))
    ]
    assert "🛒".encode()[:-1].startswith(decoded[0]) and decoded[0]
    assert decoded[1:] == [b"", None, None, None, None, None]


def stored(df) -> list[tuple]:
    return sorted(
        (doc_id, start, n, unpacked(ids)) for doc_id, start, n, ids in df.collect()
    )


def expected_token_rows(texts: dict[int, str], plain_ids) -> list[tuple]:
    ids = [plain_ids(texts[doc_id]) for doc_id in sorted(texts)]
    return list(
        zip(sorted(texts), accumulate(map(len, ids), initial=0), map(len, ids), ids)
    )


def test_store_round_trips_edge_case_documents(
    spark, tmp_path, odd_docs, tokenizer_file, plain_ids
):
    store_dir = str(tmp_path / "a störe")
    write_tokens(odd_docs, store_dir, tokenizer_file, END_ID)
    assert stored(read_tokens(spark, store_dir)) == expected_token_rows(
        EDGE_CASE_TEXTS_BY_ID, plain_ids
    )
    with pytest.raises(Exception, match="already exists"):
        write_tokens(odd_docs, store_dir, tokenizer_file, END_ID)


def test_empty_input_creates_empty_store(
    spark, tmp_path, no_docs, odd_docs, tokenizer_file
):
    assert write_tokens(no_docs, str(tmp_path), tokenizer_file, END_ID).count() == 0
    assert rows(read_tokens(spark, str(tmp_path))) == []
    assert rows(fetch_tokens(odd_docs, str(tmp_path))) == []


def test_large_end_id_widens_token_dtype(spark, tmp_path, tokenizer_file):
    write_tokens(documents(spark, [(1, "")]), str(tmp_path), tokenizer_file, 70_000)
    assert stored(read_tokens(spark, str(tmp_path))) == [(1, 0, 1, [70_000])]


def test_files_are_valid_zstandard_and_fetch_reads_only_required_frames(
    spark, tmp_path, tokenizer_file, plain_ids
):
    rng = random.Random(1)
    texts = {
        doc_id: generate_text(rng, 8) for doc_id in rng.sample(range(0, 2000, 2), 300)
    }
    expected = expected_token_rows(texts, plain_ids)
    docs = documents(spark, texts.items())
    store_dir = str(tmp_path)
    write_tokens(
        docs, store_dir, tokenizer_file, END_ID, frame_bytes=256, file_bytes=20_000
    )

    files = sorted(tmp_path.glob("*.zst"))
    stream = zstandard.ZstdDecompressor().stream_reader(
        b"".join(path.read_bytes() for path in files), read_across_frames=True
    )
    assert len(files) > 3
    assert np.frombuffer(stream.read(), "<u2").tolist() == [
        i for *_, ids in expected for i in ids
    ]

    # Simulate a bit flip in the first frame and an orphan file from a failed task attempt.
    corrupted = bytearray(files[0].read_bytes())
    corrupted[40] ^= 1
    files[0].write_bytes(corrupted)
    (tmp_path / "left-over.tokens.zst").write_bytes(files[1].read_bytes())
    doc_ids = [row[0] for row in expected[3::7]]
    requested_df = documents(
        spark, [(n, None) for n in [*doc_ids, *doc_ids, None, -1, 7, 10**9]]
    )
    assert stored(fetch_tokens(requested_df, store_dir)) == expected[3::7]
    with pytest.raises(Exception, match="CorruptFile"):
        read_tokens(spark, store_dir).collect()


def test_checksum_and_footer_validation_detect_corruption():
    data = random.Random(2).randbytes(1000)
    sink = io.BytesIO()
    writer = SeekableWriter(sink, frame_bytes=100)
    writer.write(data)
    writer.finish(b"note")
    reader = SeekableReader(sink)
    assert reader.read(95, 305) == data[95:305]
    assert (reader.read(0, 1000), reader.note()) == (data, b"note")

    # Simulate corruption. Random bytes are stored uncompressed, so only the checksum detects it.
    corrupted = bytearray(sink.getvalue())
    corrupted[50] ^= 1
    with pytest.raises(CorruptFile, match="checksum"):
        SeekableReader(io.BytesIO(corrupted)).read(0, 1)
    for size in (3, len(corrupted) - 1):
        with pytest.raises(CorruptFile):
            SeekableReader(io.BytesIO(corrupted[:size]))
