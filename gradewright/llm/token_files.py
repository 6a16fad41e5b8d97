"""Read and write a tokenized corpus as seekable Zstandard files, with one frame per document.

A corpus directory contains the ``frames`` files and two Parquet tables: ``catalogue`` maps each document to its file
and frame, and ``files`` stores each file's starting token offset. Each task attempt uses unique file names and only
committed attempts appear in the catalogue, so writes are safe under executor loss and task retries.
"""

import itertools
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from gradewright.frames import aggregate
from gradewright.llm.arrays import (
    slice_by_size,
    split_text_batches,
    rebatch_by_key,
    with_columns,
)
from gradewright.llm.documents import KEY, select_keyed_text, workspace
from gradewright.llm.encoding import (
    encode_by_words,
    encode_full_texts,
    supports_word_encoding,
)
from gradewright.llm.seekable import SeekableReader, SeekableWriter
from gradewright.operators.skew import null_safe_join, lookup_join
from gradewright.sources import filesystem
from gradewright.sources.tables import write_table

_BYTES_PER_BATCH = 4 << 20


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    file_bytes: int = 128 << 20,
) -> None:
    """Tokenize each row's text, append ``eos_id``, and write the token IDs in ascending ``doc_id`` order.

    ``tokenizer_path`` is a local JSON file for the tokenizers library. No truncation, padding or other special tokens
    are applied, so null or empty text encodes to just ``eos_id``. Duplicate rows are preserved, as dataset mixing
    requires; see ``documents`` for how irregular document IDs are ordered. Token IDs use 2 bytes if they all fit,
    otherwise 4. Each task rolls over to a new file after about ``file_bytes``. Raises ``FileExistsError`` if ``path``
    already contains a complete corpus.
    """
    spark = docs.sparkSession
    if filesystem.is_complete(spark, path):
        raise FileExistsError(f"{path} already holds token files")
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    id_type = np.dtype(
        "<u2" if max(eos_id, *tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
    )
    eos_bytes = np.array(eos_id, id_type).tobytes()
    by_words = supports_word_encoding(tokenizer)
    # Workers reuse broadcast values across tasks, so the word cache persists along with the tokenizer.
    tokenizer_broadcast = spark.sparkContext.broadcast((tokenizer, {}))
    frames_uri = filesystem.qualify_path(spark, f"{path}/frames")

    def encode(texts: pa.Array) -> list[bytes]:
        model, cache = tokenizer_broadcast.value
        encoded = (
            encode_by_words(texts, model, id_type, cache)
            if by_words
            else encode_full_texts(texts, model, id_type)
        )
        return [ids + eos_bytes for ids in encoded]

    def write_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(frames_uri)
        fs.create_dir(root)
        pending_batches = split_text_batches(batches, min(file_bytes, _BYTES_PER_BATCH))
        for file_index, first_batch in enumerate(pending_batches):
            filename = f"part-{TaskContext.get().partitionId():08}-{file_index:06}-{uuid.uuid4().hex}.zst"
            with fs.open_output_stream(
                f"{root}/{filename}", compression=None, buffer_size=1 << 20
            ) as file:
                writer = SeekableWriter(file)
                for batch in itertools.chain([first_batch], pending_batches):
                    payloads = encode(batch["text"])
                    for payload in payloads:
                        writer.add(payload)
                    yield with_columns(
                        batch.select(["doc_id"]),
                        file=pa.repeat(filename, len(batch)),
                        frame=np.arange(len(writer) - len(batch), len(writer)),
                        n_tokens=np.fromiter(map(len, payloads), np.int64)
                        // id_type.itemsize,
                    )
                    if writer.size >= file_bytes:
                        break
                writer.finish()

    # The input partition ID lets range partitioning split up duplicate rows, whose relative order does not matter.
    sorted_df = (
        select_keyed_text(docs, "spark_partition_id() AS origin")
        .repartitionByRange(*KEY, "origin")
        .sortWithinPartitions(KEY)
    )
    with workspace(spark):
        catalogue_df = sorted_df.select("doc_id", "text").mapInArrow(
            write_files, "doc_id long, file string, frame long, n_tokens long"
        )
        sizes_df = aggregate(
            write_table(catalogue_df, f"{path}/catalogue"), ["file"], n="sum(n_tokens)"
        )
        offset_expr = "sum(n) OVER (ORDER BY file) - n AS ids_before"
        write_table(
            sizes_df.selectExpr("file", offset_expr, f"{id_type.itemsize} AS id_bytes"),
            f"{path}/files",
        )
    tokenizer_broadcast.destroy()
    filesystem.mark_complete(spark, path)


def read_token_files(
    spark: SparkSession, path: str, doc_ids_df: DataFrame | None = None
) -> DataFrame:
    """Read the stored documents as ``doc_id``, ``start`` (token offset in the corpus), ``n_tokens`` and ``ids``.

    ``ids`` is binary, with one little-endian unsigned 32-bit integer per token. If ``doc_ids_df`` is given, only the
    frames for its ``doc_id`` values are read. Raises an error if a frame fails checksum validation.
    """
    if not filesystem.is_complete(spark, path):
        raise FileNotFoundError(f"{path} holds no complete token files")
    frames_uri = filesystem.qualify_path(spark, f"{path}/frames")

    def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(frames_uri)
        for entries in rebatch_by_key(batches, "file", "file", 1):
            with fs.open_input_file(f"{root}/{entries['file'][0]}") as file:
                yield from _read_frames(SeekableReader(file), entries)

    catalogue_df = spark.read.parquet(f"{path}/catalogue")
    if doc_ids_df is not None:
        catalogue_df = null_safe_join(
            catalogue_df, doc_ids_df.select("doc_id"), ["doc_id"], "semi"
        )
    files_df = spark.read.parquet(f"{path}/files")
    # Catalogue entries are tiny compared with the frames they reference, so Spark must not coalesce partitions by size.
    partitioned_df = lookup_join(catalogue_df, files_df, ["file"]).repartition(
        max(files_df.count(), 1), "file"
    )
    return partitioned_df.sortWithinPartitions("file", "frame").mapInArrow(
        read_files, "doc_id long, start long, n_tokens long, ids binary"
    )


def _read_frames(
    reader: SeekableReader, entries: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    token_offset = entries["ids_before"][0].as_py()
    id_bytes = entries["id_bytes"][0].as_py()
    for chunk in slice_by_size(entries["n_tokens"].to_numpy(), _BYTES_PER_BATCH // 4):
        frames = entries["frame"][chunk].to_numpy()
        ids = [
            np.frombuffer(reader.read(frame), f"<u{id_bytes}")
            for frame in frames.tolist()
        ]
        yield with_columns(
            entries.select(["doc_id"])[chunk],
            start=token_offset + reader.content_offsets[frames] // id_bytes,
            n_tokens=np.fromiter(map(len, ids), np.int64),
            ids=pa.array(
                [document.astype("<u4").tobytes() for document in ids], pa.binary()
            ),
        )
