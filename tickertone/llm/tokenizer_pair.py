"""Align the tokens of two tokenizers by byte offset over the same texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers.pre_tokenizers import ByteLevel

from tickertone.llm.batches import text_chunk_slices
from tickertone.llm.ragged import (
    to_list_array,
    lengths_to_offsets,
    pack_lists,
    segment_sums,
    unpack_lists,
)
from tickertone.llm.tokens import load_tokenizer
from tickertone.llm.vocabularies import (
    BYTE_LEVEL_FILE,
    PIECE_FILE,
    byte_level_bytes,
    piece_bytes,
    read_tokenizer,
)
from tickertone.llm.word_cache import WordCache

_SPACE = ord(" ")
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_BYTES_PER_CALL = 1 << 20


class AlignmentResult(NamedTuple):
    """Per-text token and group counts, serialized groups, and the token ID pair of each link."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    groups: pa.Array
    linked_a: pa.ListArray
    linked_b: pa.ListArray


class TokenizerPair:
    """A byte-level ``tokenizers`` model (A) and a SentencePiece model (B) for use on executors.

    The files default to ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``.
    Both are broadcast. ``twins`` maps each ID in A to the ID in B with the same bytes, or to -1.
    """

    def __init__(
        self, spark: SparkSession, path_a: str | None = None, path_b: str | None = None
    ):
        files = read_tokenizer(path_a, BYTE_LEVEL_FILE), read_tokenizer(
            path_b, PIECE_FILE
        )
        self.twins = Aligner(*files).twins()
        self._shared = spark.sparkContext.broadcast({"files": files})

    def align(self, texts: pa.Array) -> AlignmentResult:
        # Workers reuse broadcast values across tasks, so the word cache stored here persists too.
        worker_state = self._shared.value
        if "aligner" not in worker_state:
            worker_state["aligner"] = Aligner(*worker_state["files"])
        return worker_state["aligner"].align(texts)


class Aligner:
    """Aligns A's tokens for a space-prefixed text with those of B, which adds that space itself.

    If neither tokenizer ever merges a word with the following space, texts are split into words and
    each distinct word is encoded and aligned once. The same applies to line feeds and tabs, which
    keeps segments short for lists and scripts without spaces. Otherwise, texts are encoded whole.
    """

    def __init__(self, file_a: bytes, file_b: bytes):
        self._a = load_tokenizer(file_a.decode())
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_proto=file_b)
        token_bytes = {"a": byte_level_bytes(self._a), "b": piece_bytes(self._b)}
        self._bytes = {side: pa.array(tokens) for side, tokens in token_bytes.items()}
        self._numerals = pa.array(range(max(map(len, self._bytes.values())))).cast(
            pa.string()
        )
        self._cache = WordCache(self._encode)
        self._openers = (
            [_SPACE, *self._lone_breaks()] if self._both_split_at_spaces() else []
        )

    def twins(self) -> np.ndarray:
        """Map A's IDs to byte-identical IDs in B, or -1. Like B, prefer pieces to byte fallback."""
        order = sorted(range(len(self._b)), key=self._b.is_byte)
        indices = pc.index_in(self._bytes["a"], value_set=self._bytes["b"].take(order))
        return pa.array(order, pa.int32()).take(indices).fill_null(-1).to_numpy()

    def align(self, texts: pa.Array) -> AlignmentResult:
        """Align texts. Those that are null, empty or altered by either tokenizer get no tokens."""
        words, offsets = self._words(texts)
        dict_encoded = words.dictionary_encode()
        per_word, indices = (
            self._align_words(dict_encoded.dictionary),
            dict_encoded.indices.to_numpy(),
        )
        is_lossless = segment_sums(per_word.n_a[indices] == 0, offsets) == 0
        indices = indices[np.repeat(is_lossless, np.diff(offsets))]
        offsets = lengths_to_offsets(np.diff(offsets) * is_lossless)
        linked_ids = per_word.linked_a.take(indices), per_word.linked_b.take(indices)
        return AlignmentResult(
            *(
                segment_sums(n[indices], offsets)
                for n in (per_word.n_a, per_word.n_b, per_word.n_groups)
            ),
            pc.binary_join(to_list_array(per_word.groups.take(indices), offsets), ";"),
            *(
                to_list_array(ids.values, ids.offsets.to_numpy()[offsets])
                for ids in linked_ids
            ),
        )

    def _both_split_at_spaces(self) -> bool:
        pre_tokenizer = self._a.pre_tokenizer
        return (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and self._a.normalizer is None
            and all(
                token.special for token in self._a.get_added_tokens_decoder().values()
            )
            and not any(
                b" " in piece.lstrip(b" ") for piece in self._bytes["b"].to_pylist()
            )
        )

    def _lone_breaks(self) -> set[int]:
        """Return the tab and line feed bytes B never merges, or none if A adds a prefix space."""
        if self._a.pre_tokenizer.add_prefix_space:
            return set()
        merged_bytes = b"".join(
            piece for piece in self._bytes["b"].to_pylist() if len(piece) > 1
        )
        return set(b"\t\n") - set(merged_bytes)

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Prefix texts with a space and split before lone delimiters not followed by whitespace."""
        data, offsets = unpack_lists(texts)
        data = np.insert(data, offsets[:-1], _SPACE)
        offsets = offsets + np.arange(len(offsets))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        delimiter_positions = np.flatnonzero(
            np.isin(data[:-1], np.uint8(self._openers), kind="sort")
        )
        before = data[delimiter_positions - 1]
        after = data[delimiter_positions + 1]
        starts_word = (
            (before != _SPACE)
            & (after > _SPACE)
            & ~np.isin(after, _UNICODE_SPACE_LEAD_BYTES)
        )
        is_boundary[delimiter_positions[starts_word]] = True
        word_offsets = np.flatnonzero(is_boundary)
        return pack_lists(data, word_offsets, pa.string()), np.searchsorted(
            word_offsets, offsets
        )

    def _encode(self, words: pa.Array) -> dict[str, pa.Array]:
        """Encode each word with A and B. Both ID lists are empty if either fails to round-trip."""
        list_type = pa.list_(
            pa.from_numpy_dtype(np.min_scalar_type(len(self._numerals)))
        )
        chunks = {"a": [], "b": []}
        for chunk_slice in text_chunk_slices(words, _BYTES_PER_CALL):
            chunk_words = words[chunk_slice].to_pylist()
            encodings_a = self._a.encode_batch_fast(
                chunk_words, add_special_tokens=False
            )
            ids_b = self._b.encode(
                [word.removeprefix(" ") for word in chunk_words], num_threads=1
            )
            # Before a tab or line feed, B's prefix space is a separate token that is not in the text.
            ids_b = [
                ids if word[0] == " " else ids[1:]
                for word, ids in zip(chunk_words, ids_b)
            ]
            chunks["a"].append(
                pa.array([encoding.ids for encoding in encodings_a], list_type)
            )
            chunks["b"].append(pa.array(ids_b, list_type))
        ids = {
            side: pa.chunked_array(arrays, list_type).combine_chunks()
            for side, arrays in chunks.items()
        }

        def round_trips(side: str) -> pa.Array:
            tokens = to_list_array(
                self._bytes[side].take(ids[side].values), ids[side].offsets
            )
            return pc.equal(pc.binary_join(tokens, b""), words.cast(pa.binary()))

        is_lossless = pc.and_(round_trips("a"), round_trips("b"))
        return {
            side: pc.if_else(is_lossless, ids[side], pa.scalar([], list_type))
            for side in ids
        }

    def _align_words(self, words: pa.Array) -> AlignmentResult:
        """Align words. Each span between token boundaries is a link; shared boundaries end groups."""
        encoded = self._cache.look_up(words)
        ids = {side: id_lists.values.to_numpy() for side, id_lists in encoded.items()}
        token_ends = {
            side: np.cumsum(pc.binary_length(self._bytes[side]).to_numpy()[ids[side]])
            for side in ids
        }
        link_ends = np.flatnonzero(
            np.bincount(np.concatenate(list(token_ends.values())))
        )
        is_token_end = {
            side: np.bincount(token_ends[side])[link_ends] > 0 for side in ids
        }
        tokens_before = {side: lengths_to_offsets(is_token_end[side]) for side in ids}
        group_offsets = np.append(
            0, np.flatnonzero(is_token_end["a"] & is_token_end["b"]) + 1
        )

        def format_groups(side: str) -> pa.Array:
            id_strings = self._numerals.take(ids[side])
            return pc.binary_join(
                to_list_array(id_strings, tokens_before[side][group_offsets]), ","
            )

        groups = pc.binary_join_element_wise(
            format_groups("a"), format_groups("b"), "|"
        )
        link_offsets = np.searchsorted(
            tokens_before["a"], encoded["a"].offsets.to_numpy()
        )
        word_group_offsets = np.searchsorted(group_offsets, link_offsets)
        return AlignmentResult(
            *(np.diff(encoded[side].offsets.to_numpy()) for side in ids),
            np.diff(word_group_offsets),
            pc.binary_join(to_list_array(groups, word_group_offsets), ";"),
            *(
                to_list_array(ids[side][tokens_before[side][:-1]], link_offsets)
                for side in ids
            ),
        )
