"""On-disk token id store with one zstandard frame per document and a shared trained dictionary.

    dictionary.zstd    the compression dictionary
    frames/*.bin       magic bytes and the dictionary's SHA-256, then the frames in id order
    index/             Parquet: each document's file, byte range, and token range within the file
    files/             Parquet: each file's global token offset
    manifest.json      the token id width, the dictionary and tokenizer hashes, and whether
                       dictionary training succeeded; written last

The dictionary lets short documents compress well individually, and the index allows fetching one
with a single range read. Each task attempt writes its own file and the index references only the
committed attempt, so a lost executor leaves at most an orphaned file.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tickertone.llm.batches import chunk_slices
from tickertone.llm.relational import with_running_total
from tickertone.llm.tokens import Encoder, as_binary, prepare_for_encoding
from tickertone.sources.folder import Folder

MAGIC = b"TOKZSTD1"
# Maximum number of token ids per dictionary training chunk.
CHUNK_TOKENS = 1024
_TOKEN_BATCH_SIZE = 1 << 21
_INDEX_SCHEMA = (
    "doc_id bigint, file string, byte_offset bigint, n_bytes bigint, "
    "token_offset bigint, n_tokens bigint"
)
_FILES_SCHEMA = "file string, tokens_before bigint"


def write_token_store(
    docs: DataFrame,
    path: str,
    encoder: Encoder,
    dictionary_bytes: int = 112_640,
    sample_chunks: int = 2048,
    level: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Encode all documents into a new store in ascending id order, one file per shuffle partition.

    The dictionary is trained on at most ``sample_chunks`` chunks, sampled by hash from documents of
    any length. If the corpus is too small to train on, its raw content is used as the dictionary
    and the manifest records this. ``path`` must be empty and accessible to both Spark and PyArrow.

    Null or empty text is encoded as just the end token id. Each document is one frame, regardless
    of length. Null ids sort first; rows with duplicate ids are all stored, in deterministic order.
    Empty input produces an empty store.
    """
    spark = docs.sparkSession
    folder = Folder(spark, path)
    if folder.names("*"):
        raise FileExistsError(f"{path} is not empty.")
    uri = folder.uri()
    docs = prepare_for_encoding(docs, id_column, text_column)
    id_type = "<u2" if encoder.largest_id() < 1 << 16 else "<u4"
    dictionary = _train_dictionary(
        _sample_chunks(docs, encoder, id_type, sample_chunks), dictionary_bytes
    )
    fs, root = _resolve_file_system(uri)
    fs.create_dir(f"{root}/frames")
    with fs.open_output_stream(f"{root}/dictionary.zstd", compression=None) as out:
        out.write(dictionary)

    def write_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            encoded = encoder.encode(chain([first_batch], batches))
            yield from _write_file(encoded, uri, dictionary, id_type, level)

    # The text hash spreads rows with duplicate ids across partitions and acts as a tiebreaker.
    sort_keys = "doc_id", xxhash64("text")
    sorted_df = docs.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sorted_df.mapInArrow(write_frames, _INDEX_SCHEMA).write.parquet(
        f"{folder.path}/index"
    )

    index_df = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder.path}/index")
    token_counts_df = index_df.groupBy("file").agg(F.sum("n_tokens").alias("n_tokens"))
    end_offsets_df = with_running_total(
        token_counts_df, "end", col("n_tokens"), ["file"]
    )
    end_offsets_df.selectExpr("file", "end - n_tokens AS tokens_before").write.parquet(
        f"{folder.path}/files"
    )
    manifest = {
        "id_type": id_type,
        "end_id": encoder.end_id,
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "dictionary_is_trained": zstandard.ZstdCompressionDict(dictionary).dict_id()
        != 0,
        "tokenizer_sha256": hashlib.sha256(encoder.definition.encode()).hexdigest(),
    }
    folder.create_text("manifest.json", json.dumps(manifest, indent=2))


def read_token_store(
    spark: SparkSession, path: str, where: Column | str = "true"
) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``token_ids`` for the stored documents.

    ``start`` is the document's global token offset, and token ids are little-endian unsigned 32-bit
    integers. A ``where`` predicate on ``doc_id`` or ``n_tokens`` is pushed down to the index, so
    only matching frames are read. A mismatched dictionary or a corrupt frame raises an error.
    """
    folder = Folder(spark, path)
    uri = folder.uri()
    manifest = json.loads(folder.read_text("manifest.json"))
    fs, root = _resolve_file_system(uri)
    with fs.open_input_file(f"{root}/dictionary.zstd") as source:
        dictionary = source.read()
    if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
        raise ValueError(
            f"The dictionary in {path} is not the one that wrote the store."
        )

    def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_name in batch["file"].unique().to_pylist():
                entries = batch.filter(pc.equal(batch["file"], file_name))
                yield from _read_file(
                    entries, uri, file_name, dictionary, manifest["id_type"]
                )

    index_df = (
        spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder.path}/index").filter(where)
    )
    file_offsets_df = spark.read.schema(_FILES_SCHEMA).parquet(f"{folder.path}/files")
    # The index is far smaller than the frames, so base parallelism on file count, not index size.
    entries_df = index_df.repartition(max(file_offsets_df.count(), 1), "file").join(
        file_offsets_df, "file"
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
    return entries_df.sortWithinPartitions("file", "byte_offset").mapInArrow(
        read_frames, schema
    )


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _build_header(dictionary: bytes) -> bytes:
    return MAGIC + hashlib.sha256(dictionary).digest()


def _sample_chunks(
    docs: DataFrame, encoder: Encoder, id_type: str, max_chunks: int
) -> list[bytes]:
    """Sample at most ``max_chunks`` serialised chunks from roughly that many documents."""

    def serialise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tokens, offsets in encoder.encode(batches):
            chunk_starts = (
                range(start, end, CHUNK_TOKENS) for start, end in pairwise(offsets)
            )
            chunk_offsets = np.array([*chain.from_iterable(chunk_starts), len(tokens)])
            yield pa.record_batch(
                {"ids": _serialise_chunks(tokens, chunk_offsets, id_type)}
            )

    hash_bucket = pmod(xxhash64("doc_id", "text"), lit(max(docs.count(), 1)))
    chunks_df = docs.filter(hash_bucket < max_chunks).mapInArrow(
        serialise, "ids binary"
    )
    return (
        chunks_df.orderBy(xxhash64("ids"), "ids")
        .limit(max_chunks)
        .toArrow()["ids"]
        .to_pylist()
    )


def _train_dictionary(samples: list[bytes], max_bytes: int) -> bytes:
    """Train a dictionary of at most ``max_bytes``. Fall back to raw samples if there are too few."""
    try:
        return zstandard.train_dictionary(max_bytes, samples, k=256, d=6).as_bytes()
    except zstandard.ZstdError:
        return MAGIC + b"".join(samples)[: max_bytes - len(MAGIC)]


def _serialise_chunks(
    tokens: np.ndarray, offsets: np.ndarray, id_type: str
) -> list[bytes]:
    tokens = tokens.astype(id_type)
    return [tokens[start:end].tobytes() for start, end in pairwise(offsets)]


def _write_file(
    encoded: Iterator[tuple], uri: str, dictionary: bytes, id_type: str, level: int
) -> Iterator[pa.RecordBatch]:
    """Write this task's documents to a new file and yield their index entries."""
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    compressor = zstandard.ZstdCompressor(
        level, zstd_dict, write_checksum=True, write_dict_id=False
    )
    file_name = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.bin"
    fs, root = _resolve_file_system(uri)
    n_tokens = 0
    with fs.open_output_stream(f"{root}/frames/{file_name}") as out:
        out.write(_build_header(dictionary))
        for doc_ids, tokens, offsets in encoded:
            frames = [
                compressor.compress(ids)
                for ids in _serialise_chunks(tokens, offsets, id_type)
            ]
            sizes = np.array([len(frame) for frame in frames])
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "file": pa.repeat(file_name, len(frames)),
                    "byte_offset": out.tell() + np.cumsum(sizes) - sizes,
                    "n_bytes": sizes,
                    "token_offset": n_tokens + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                }
            )
            out.write(b"".join(frames))
            n_tokens += len(tokens)


def _read_file(
    entries: pa.RecordBatch, uri: str, file_name: str, dictionary: bytes, id_type: str
) -> Iterator[pa.RecordBatch]:
    """Read and decompress the documents for the given index entries from a single file."""
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    fs, root = _resolve_file_system(uri)
    header = _build_header(dictionary)
    with fs.open_input_file(f"{root}/frames/{file_name}") as source:
        if source.read(len(header)) != header:
            raise ValueError(f"{file_name} was written with another dictionary.")
        for row_slice in chunk_slices(
            entries["n_tokens"].to_numpy(), _TOKEN_BATCH_SIZE
        ):
            batch = entries[row_slice]
            frames = _read_byte_ranges(
                source, batch["byte_offset"].to_numpy(), batch["n_bytes"].to_numpy()
            )
            ids = [
                np.frombuffer(decompressor.decompress(frame), id_type)
                for frame in frames
            ]
            offsets = np.cumsum([0, *map(len, ids)])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "start": pc.add(batch["tokens_before"], batch["token_offset"]),
                    "n_tokens": np.diff(offsets),
                    "token_ids": as_binary(np.concatenate(ids), offsets),
                }
            )


def _read_byte_ranges(
    source: pa.NativeFile, offsets: np.ndarray, sizes: np.ndarray
) -> Iterator[bytes]:
    """Yield the bytes of each range, coalescing contiguous ranges into a single read."""
    ends = offsets + sizes
    split_indices = np.flatnonzero(offsets[1:] != ends[:-1]) + 1
    for starts, stops in zip(
        np.split(offsets, split_indices), np.split(ends, split_indices)
    ):
        block = source.read_at(int(stops[-1] - starts[0]), int(starts[0]))
        for start, stop in zip(starts - starts[0], stops - starts[0]):
            yield block[start:stop]
