"""Tests for token files: lossless round trips, Zstandard seekable format compliance and selective reads."""

import io
import os
import random
import struct
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import xxhash
import zstandard
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from gradewright.llm.encoding import (
    encode_by_words,
    encode_full_texts,
    supports_word_encoding,
)
from gradewright.llm.seekable import CorruptFileError, SeekableReader, SeekableWriter
from gradewright.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import (
    make_edge_case_documents,
    corpus,
    get_sorted_distinct_documents,
    generate_text,
)


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def compress_seekable(payloads: list[bytes]) -> bytes:
    buffer = io.BytesIO()
    writer = SeekableWriter(buffer)
    for payload in payloads:
        writer.add(payload)
    writer.finish()
    return buffer.getvalue()


def test_files_conform_to_zstandard_seekable_format():
    payloads = [b"first" * 100, b"", b"third"]
    data = compress_seekable(payloads)
    assert zstandard.ZstdDecompressor().stream_reader(
        data, read_across_frames=True
    ).read() == b"".join(payloads)
    assert struct.unpack("<IIIBI", data[-17:]) == (
        5,
        xxhash.xxh64_intdigest(b"third") % 2**32,
        3,
        0x80,
        0x8F92EAB1,
    )
    reader = SeekableReader(io.BytesIO(data))
    assert [reader.read(frame) for frame in (2, 1, 0)] == payloads[::-1]


def test_detects_corrupt_and_truncated_files():
    data = compress_seekable([b"first", b"second"])
    # Deliberately corrupt the first frame.
    reader = SeekableReader(io.BytesIO(data.replace(b"first", b"fixst")))
    assert reader.read(1) == b"second"
    with pytest.raises(CorruptFileError, match="checksum"):
        reader.read(0)
    for truncated in (data[:-1], data[-12:], b""):
        with pytest.raises(CorruptFileError):
            SeekableReader(io.BytesIO(truncated))


def test_word_encoding_matches_full_text_encoding_and_requires_supported_tokenizer():
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    id_dtype = np.dtype("<u2")
    rng = random.Random(0)
    fragments = [
        *"asZ.,'! \n\x1f\x85\u0301\u00a0éÉİΣ7東🙂",
        "Re",
        "ll",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts = pa.array(
        ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(5000)]
    )
    word_cache = {}
    expected = encode_full_texts(texts, tokenizer, id_dtype)
    assert [
        encode_by_words(texts, tokenizer, id_dtype, word_cache) for _ in range(2)
    ] == [expected] * 2 and word_cache
    assert supports_word_encoding(tokenizer) and not supports_word_encoding(
        Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    )


@pytest.mark.parametrize(
    "name, end_id", [("word_bpe_49k.json", 1), ("byte_bpe_50k.json", 70_000)]
)
def test_round_trip_preserves_order_and_token_ids_for_edge_case_documents(
    spark, at_scale, tmp_path, name, end_id
):
    rows = make_edge_case_documents() + [
        (50, "it 's <|endoftext|>x ΟΔΟΣ é ́ \x1f\u0085 1234")
    ]
    write_token_files(
        corpus(spark, rows),
        str(tmp_path / "a b"),
        get_tokenizer_path(name),
        end_id,
        file_bytes=500,
    )
    token_rows = sorted(
        read_token_files(spark, str(tmp_path / "a b")).collect(),
        key=lambda row: row.start,
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    sorted_docs = sorted(
        ((doc_id, text or "") for doc_id, text in rows),
        key=get_sorted_distinct_documents(rows).index,
    )
    expected_ids = [
        tokenizer.encode(text, add_special_tokens=False).ids + [end_id]
        for _, text in sorted_docs
    ]
    assert [
        np.frombuffer(row.ids, "<u4").tolist() for row in token_rows
    ] == expected_ids
    offsets = accumulate(map(len, expected_ids), initial=0)
    assert [row[:3] for row in token_rows] == list(
        zip((doc_id for doc_id, _ in sorted_docs), offsets, map(len, expected_ids))
    )


def test_reads_only_requested_frames_and_ignores_orphan_files_from_failed_tasks(
    spark, tmp_path
):
    docs_df = corpus(spark, [(n, generate_text(n, 50)) for n in range(20)])
    write_token_files(docs_df, str(tmp_path), get_tokenizer_path(), 1)
    first_file = min((tmp_path / "frames").iterdir())
    # Deliberately corrupt the first frame and simulate a partial file left by a failed task.
    first_file.write_bytes(bytes(20) + first_file.read_bytes()[20:])
    (tmp_path / "frames" / "part-00000000-000000-lost.zst").write_bytes(b"half")
    selected_df = read_token_files(
        spark, str(tmp_path), docs_df.filter("doc_id IN (3, 17)")
    )
    assert sorted(row.doc_id for row in selected_df.collect()) == [3, 17]
    with pytest.raises(PythonException, match="frame 0"):
        read_token_files(spark, str(tmp_path)).collect()


def test_writes_empty_corpus_and_refuses_to_overwrite_existing_output(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, str(tmp_path))
    write_token_files(corpus(spark, []), str(tmp_path), get_tokenizer_path(), 1)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(corpus(spark, []), str(tmp_path), get_tokenizer_path(), 1)
