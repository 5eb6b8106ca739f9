"""Encode texts as token IDs using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer

from tickertone.llm.batches import CHUNK_BYTES, text_chunk_slices
from tickertone.llm.word_cache import CACHE_BYTES, WordCache

DEFAULT_FILE = "word_bpe_49k.json"
_WORDS_PER_CALL = 32
_ID_LIST_TYPE = pa.list_(pa.uint32())


class Encoder:
    """A tokenizer for use on executors that appends ``end_id`` to every document.

    The tokenizer file is read on the driver and broadcast, so executors need no local copy. It
    defaults to ``word_bpe_49k.json`` in the ``TOKENIZER_DIR`` directory.
    """

    def __init__(self, spark: SparkSession, path: str | None = None, end_id: int = 1):
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
        self.end_id = end_id
        self._shared = spark.sparkContext.broadcast(
            {"definition": path.read_text("utf-8")}
        )

    @property
    def definition(self) -> str:
        return self._shared.value["definition"]

    def largest_id(self) -> int:
        return max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )

    def encode(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield doc IDs, flattened tokens and offsets per chunk of ``prepare_for_encoding`` rows."""
        # Workers reuse broadcast values across tasks, so the word cache stored here persists too.
        worker_state = self._shared.value
        if "tokenizer" not in worker_state:
            worker_state["tokenizer"] = CachingTokenizer(self.definition)
        for batch in batches:
            for chunk_slice in text_chunk_slices(batch["text"], CHUNK_BYTES):
                tokens, offsets = worker_state["tokenizer"].encode(
                    batch["text"][chunk_slice].fill_null("")
                )
                tokens_with_eos = np.insert(tokens, offsets[1:], self.end_id)
                yield batch["doc_id"][
                    chunk_slice
                ], tokens_with_eos, offsets + np.arange(len(offsets))
                pa.default_memory_pool().release_unused()


def prepare_for_encoding(
    docs: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Select ``doc_id`` and ``text`` in the schema that ``Encoder`` expects."""
    doc_id = col(id_column).cast("long").alias("doc_id")
    return docs.select(doc_id, make_valid_utf8(text_column).alias("text"))


def as_binary(tokens: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the tokens between consecutive offsets as little-endian unsigned 32-bit integers."""
    buffers = (4 * offsets).astype(np.int32), tokens.astype("<u4", copy=False)
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class CachingTokenizer:
    """Produces the same IDs as the underlying tokenizer, without adding special tokens.

    If the tokenizer discards whitespace, texts can be encoded word by word. Each distinct word is
    then encoded once and cached, using up to ``cache_bytes``. Otherwise, texts are encoded whole.
    """

    def __init__(self, definition: str, cache_bytes: int = CACHE_BYTES):
        self._tokenizer = load_tokenizer(definition)
        self._cache = WordCache(self._encode_words, cache_bytes)
        self._by_word = self._drops_white_space()
        if self._by_word:
            # Words never contain a newline, so it can be used as a separator token.
            self._tokenizer.add_special_tokens(["\n"])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs of n texts and their n + 1 offsets."""
        if not self._by_word:
            ids = pa.array(
                [self._plain(text) for text in texts.to_pylist()], _ID_LIST_TYPE
            )
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._cache.look_up(dict_encoded.dictionary)["ids"].take(
            dict_encoded.indices
        )
        return ids.values.to_numpy(), ids.offsets.to_numpy()[words.offsets.to_numpy()]

    def _plain(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _drops_white_space(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if any(token.content.split() != [token.content] for token in added_tokens):
            return False
        words = ["It", "'s", "of", "the", "1", "2", ",", ".", "é", "end"]
        expected_ids = [token for word in words for token in self._plain(word)]
        separators = [*" \t\n\v\f\r", "  "]
        return all(
            self._plain(sep.join(["", *words, ""])) == expected_ids
            for sep in separators
        )

    def _encode_words(self, distinct_words: pa.Array) -> dict[str, pa.Array]:
        words, ids = distinct_words.to_pylist(), []
        for start in range(0, len(words), _WORDS_PER_CALL):
            ids += self._plain("\n".join(words[start : start + _WORDS_PER_CALL]) + "\n")
        ids = np.array(ids, np.uint32)
        is_separator = ids == self._tokenizer.token_to_id("\n")
        offsets = np.append(0, np.flatnonzero(is_separator) - np.arange(len(words)))
        return {
            "ids": pa.ListArray.from_arrays(
                offsets.astype(np.int32), ids[~is_separator]
            )
        }
