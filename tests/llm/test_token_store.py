import json
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark import TaskContext
from pyspark.errors import PythonException

from tests.llm.support import make_documents, reference_token_ids, sample
from tests.support import configured, collect_rows, sample_tables_dir
from tickertone.llm.queries import stored_token_ids
from tickertone.llm.token_store import read_token_store, write_token_store
from tickertone.llm.tokens import Encoder

MULTI_FILE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
LONG_TEXT = "ab " * 150_000
ROWS = [
    (9, "last"),
    (-4, None),
    (2, ""),
    (5, "x y"),
    (5, "x y"),
    (None, "no id"),
    (3, LONG_TEXT),
]


def as_bytes(token_ids):
    return np.array(token_ids, "<u4").tobytes()


@pytest.mark.parametrize("end_id", [1, 70_000])
def test_edge_case_rows_round_trip_in_id_order(spark, tmp_path, end_id):
    with configured(spark, MULTI_FILE_CONF):
        write_token_store(
            make_documents(spark, ROWS), str(tmp_path), Encoder(spark, end_id=end_id)
        )
    sorted_rows = sorted(ROWS, key=lambda row: (row[0] is not None, row[0]))
    token_ids = [[*reference_token_ids(text)[:-1], end_id] for _, text in sorted_rows]
    offsets = accumulate(map(len, token_ids), initial=0)
    assert collect_rows(read_token_store(spark, str(tmp_path)).orderBy("start")) == [
        (row[0], offset, len(ids), as_bytes(ids))
        for row, offset, ids in zip(sorted_rows, offsets, token_ids)
    ]


def test_empty_input_creates_empty_store_that_cannot_be_overwritten(spark, tmp_path):
    write_token_store(make_documents(spark, []), str(tmp_path), Encoder(spark))
    assert read_token_store(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_store(make_documents(spark, ROWS), str(tmp_path), Encoder(spark))


@pytest.mark.parametrize("n_texts, is_trained", [(120, True), (0, False)])
def test_dictionary_training_includes_long_texts(spark, tmp_path, n_texts, is_trained):
    text = " ".join(doc["text"] for doc in sample()[:n_texts])
    write_token_store(make_documents(spark, [(1, text)]), str(tmp_path), Encoder(spark))
    dictionary = zstandard.ZstdCompressionDict(
        (tmp_path / "dictionary.zstd").read_bytes()
    )
    manifest = json.loads((tmp_path / "manifest.json").read_text())
    assert bool(dictionary.dict_id()) == manifest["dictionary_is_trained"] == is_trained


def test_task_retry_does_not_corrupt_store(spark, tmp_path):
    class FailOnceEncoder(Encoder):
        def encode(self, batches):
            yield from super().encode(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("lost")

    write_token_store(
        make_documents(spark, ROWS[:3]), str(tmp_path), FailOnceEncoder(spark)
    )
    result_df = read_token_store(spark, str(tmp_path)).select("doc_id", "start")
    assert sorted(collect_rows(result_df)) == [(-4, 0), (2, 1), (9, 2)]
    assert len(list(tmp_path.glob("frames/*.bin"))) == 2


def test_read_supports_random_access_and_detects_corruption(spark, tmp_path):
    docs_df = make_documents(spark, [(1, "first"), (2, "second")])
    write_token_store(docs_df, str(tmp_path), Encoder(spark))
    (frames_path,) = tmp_path.glob("frames/*.bin")
    # Deliberately corrupt the last frame's checksum, then the dictionary.
    frames_path.write_bytes(frames_path.read_bytes()[:-4] + b"\0\0\0\0")
    first_doc_df = read_token_store(spark, str(tmp_path), "doc_id = 1")
    assert collect_rows(first_doc_df) == [
        (1, 0, 2, as_bytes(reference_token_ids("first")))
    ]
    with pytest.raises(PythonException, match="checksum"):
        read_token_store(spark, str(tmp_path)).collect()
    (tmp_path / "dictionary.zstd").write_bytes(b"another dictionary")
    with pytest.raises(ValueError, match="dictionary"):
        read_token_store(spark, str(tmp_path))


def test_stored_token_ids_round_trip_and_dictionary_improves_compression(
    spark, tmp_path
):
    with configured(spark, MULTI_FILE_CONF):
        result_df = stored_token_ids(spark, sample_tables_dir("sf0.001"), str(tmp_path))
    token_ids = {
        doc["doc_id"]: reference_token_ids(doc["text"])
        for doc in sample(scale="sf0.001")
    }
    offsets = accumulate(
        (len(token_ids[doc_id]) for doc_id in sorted(token_ids)), initial=0
    )
    assert Counter(collect_rows(result_df)) == Counter(
        (
            doc_id,
            offset,
            len(token_ids[doc_id]),
            zlib.crc32(as_bytes(token_ids[doc_id])),
        )
        for doc_id, offset in zip(sorted(token_ids), offsets)
    )

    index = pq.read_table(tmp_path / "index").to_pylist()
    dictionary = zstandard.ZstdCompressionDict(
        (tmp_path / "dictionary.zstd").read_bytes()
    )
    assert dictionary.dict_id() and len({entry["file"] for entry in index}) > 1
    entry = index[7]
    frame = (tmp_path / "frames" / entry["file"]).read_bytes()[entry["byte_offset"] :]
    decompressed = zstandard.ZstdDecompressor(dictionary).decompress(
        frame[: entry["n_bytes"]]
    )
    assert np.frombuffer(decompressed, "<u2").tolist() == token_ids[entry["doc_id"]]
    size_without_dict = sum(
        len(zstandard.compress(np.array(ids, "<u2").tobytes()))
        for ids in token_ids.values()
    )
    assert sum(entry["n_bytes"] for entry in index) < 0.9 * size_without_dict
