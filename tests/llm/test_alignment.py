"""Tests for token alignment between two tokenizers."""

import hashlib
import json
from collections import Counter
from functools import cache
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.support import row_counts, make_documents, sample, tokenizer_file
from tests.support import collect_rows, sample_tables_dir
from tickertone.llm.alignment import (
    align_documents,
    count_links,
    parse_group_ids,
    with_link_support,
)
from tickertone.llm.queries import token_alignment, vocabulary_map
from tickertone.llm.tokenizer_pair import Aligner, TokenizerPair
from tickertone.llm.vocabularies import (
    BYTE_LEVEL_FILE,
    PIECE_FILE,
    byte_level_bytes,
    piece_bytes,
)

DOCS = [
    (1, "The quick tokenisation of antidisestablishmentarianism"),
    (1, "The quick tokenisation of antidisestablishmentarianism"),
    (None, "  two  spaces \n\t a   b it 's <|endoftext|> <s> <0x41> "),
    (3, None),
    (4, ""),
    (5, " "),
    (6, "the low line ▁ reads as a space"),
    (7, "株価 🔥 \0 naïve 12345"),
    (8, "haha hahaha ahahaha " + "z" * 3001 + " the end" * 20_000),
]
FRAGMENTS = [*" \n\r\t\x1c\x85  　'.1é株🔥", " ", " ", "s", "the", "ing", "<s>", "–"]


@cache
def files():
    return (
        tokenizer_file(BYTE_LEVEL_FILE).read_bytes(),
        tokenizer_file(PIECE_FILE).read_bytes(),
    )


@cache
def libraries(file_a):
    a = Tokenizer.from_buffer(file_a)
    b = SentencePieceProcessor(model_proto=files()[1])
    a.encode_special_tokens = True
    return a, b, byte_level_bytes(a), piece_bytes(b)


@cache
def aligner(file_a):
    return Aligner(file_a, files()[1])


def reference_alignment(text, file_a=None):
    """Compute the expected groups and links by encoding the full text with both tokenizers."""
    a, b, bytes_a, bytes_b = libraries(file_a or files()[0])
    ids_a = a.encode(f" {text}", add_special_tokens=False).ids
    ids_b = b.encode(text or "")
    token_bytes = [bytes_a[n] for n in ids_a], [bytes_b[n] for n in ids_b]
    if not text or any(
        b"".join(tokens) != f" {text}".encode() for tokens in token_bytes
    ):
        return [], []
    index_a, index_b = (
        [n for n, token in enumerate(tokens) for _ in token] for tokens in token_bytes
    )
    links = [(ids_a[i], ids_b[j]) for i, j in sorted(set(zip(index_a, index_b)))]
    boundaries = sorted(
        set(accumulate(map(len, token_bytes[0])))
        & set(accumulate(map(len, token_bytes[1])))
    )
    groups = [
        (
            ids_a[index_a[start] : index_a[end - 1] + 1],
            ids_b[index_b[start] : index_b[end - 1] + 1],
        )
        for start, end in zip([0, *boundaries], boundaries)
    ]
    return groups, links


def format_groups(groups):
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in groups
    )


def reference_report(docs):
    """Return the expected per-document rows, and each linked pair's count and best-match flag."""
    aligned = [(doc_id, *reference_alignment(text)) for doc_id, text in docs]
    counts = Counter(link for *_, links in aligned for link in set(links))
    max_counts = Counter()
    for (a, _), count in counts.items():
        max_counts[a] = max(max_counts[a], count)
    rows = []
    for doc_id, groups, links in aligned:
        sizes = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        n_best = sum(counts[link] == max_counts[link[0]] for link in links)
        support = n_best, sum(counts[link] for link in links)
        rows.append(
            (doc_id, *sizes, len(groups), len(links), format_groups(groups), *support)
        )
    return rows, [(*link, n, n == max_counts[link[0]]) for link, n in counts.items()]


@pytest.fixture(scope="module")
def pair(spark):
    return TokenizerPair(spark)


def assert_alignment_matches_reference(texts, file_a):
    actual = aligner(file_a).align(pa.array(texts, pa.string()))
    expected = [reference_alignment(text, file_a) for text in texts]
    assert actual.groups.to_pylist() == [
        format_groups(groups) for groups, _ in expected
    ]
    linked_ids = zip(actual.linked_a.to_pylist(), actual.linked_b.to_pylist())
    assert [list(zip(a, b)) for a, b in linked_ids] == [links for _, links in expected]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join) | st.text())
)
def test_per_word_alignment_matches_full_text_alignment(texts):
    assert_alignment_matches_reference(texts, files()[0])


def test_text_without_spaces_is_split_on_newlines_and_tabs():
    text = "株価上昇。\n\nname\tvalue\r\n" * 2000
    fresh_aligner = Aligner(*files())
    assert fresh_aligner.align(pa.array([text])).groups.to_pylist() == [
        format_groups(reference_alignment(text)[0])
    ]
    assert len(fresh_aligner._cache.known) == 5


def test_add_prefix_space_disables_splitting_on_newlines():
    config = json.loads(files()[0])
    config["pre_tokenizer"]["add_prefix_space"] = True
    assert_alignment_matches_reference(["one\ntwo\tthree"], json.dumps(config).encode())


def test_multiword_token_falls_back_to_full_text_encoding():
    config = json.loads(files()[0])
    multiword_token = {"id": 50257, "content": "of the", "special": False}
    config["added_tokens"].append(config["added_tokens"][0] | multiword_token)
    assert_alignment_matches_reference(["one of the best"], json.dumps(config).encode())


def test_token_bytes_match_tokenizer_decoding(pair):
    a, b, bytes_a, bytes_b = libraries(files()[0])
    decoded = a.decode_batch(
        [[n] for n in range(len(bytes_a))], skip_special_tokens=False
    )
    assert decoded == [token.decode(errors="replace") for token in bytes_a]
    vocab_b = set(bytes_b)
    for token, match_id in zip(bytes_a, pair.twins):
        assert bytes_b[match_id] == token if token in vocab_b else match_id == -1
    match_ids = [int(pair.twins[a.token_to_id(token)]) for token in ("Ġthe", "a", "Ċ")]
    assert b.id_to_piece(match_ids) == ["▁the", "a", "<0x0A>"]


@pytest.mark.parametrize("head_bytes", [1 << 20, 600, 0])
def test_link_support_matches_reference_on_edge_cases(spark, pair, head_bytes):
    aligned_df = align_documents(make_documents(spark, DOCS), pair)
    extra_cols = {name: lit("extra") for name in ("kept", "rare", "pair", "_row")}
    actual_df = with_link_support(
        aligned_df.withColumns(extra_cols | {"n_best": lit(0)}), pair, head_bytes
    )
    assert row_counts(actual_df.drop(*extra_cols)) == row_counts(
        reference_report(DOCS)[0]
    )


def test_link_with_exact_and_partial_overlap_counts_once_per_document(spark, pair):
    def has_exact_and_partial_overlap(text):
        groups, links = reference_alignment(text)
        exact_counts = Counter((*a, *b) for a, b in groups if len(a) == len(b) == 1)
        return any(links.count(link) > count for link, count in exact_counts.items())

    texts = [
        f"{prefix}{unit * n} 1{unit}1"
        for unit in ("zz", "aa", "00")
        for n in range(2, 6)
        for prefix in "abfjz"
    ]
    docs = list(enumerate(filter(has_exact_and_partial_overlap, texts)))
    counts_df = count_links(align_documents(make_documents(spark, docs), pair), pair)
    assert docs and row_counts(counts_df.drop("is_twin")) == row_counts(
        reference_report(docs)[1]
    )


def test_parse_group_ids_returns_arrays(spark, pair):
    aligned_df = align_documents(make_documents(spark, [DOCS[3], DOCS[7]]), pair)
    expected = [{"a": a, "b": b} for a, b in reference_alignment(DOCS[7][1])[0]]
    assert dict(
        collect_rows(aligned_df.select("doc_id", parse_group_ids("groups")))
    ) == {3: [], 7: expected}


def test_empty_input_returns_no_rows(spark, pair):
    assert not collect_rows(
        with_link_support(align_documents(make_documents(spark, []), pair), pair)
    )


def test_jobs_match_reference(spark):
    rows, counts = reference_report(
        [(row["doc_id"], row["text"]) for row in sample(scale="sf0.001")]
    )
    expected = [
        (*row[:5], *row[6:], row[5] and hashlib.sha256(row[5].encode()).hexdigest())
        for row in rows
    ]
    sf_dir = sample_tables_dir("sf0.001")
    assert row_counts(token_alignment(spark, sf_dir)) == row_counts(expected)
    best_links = [count[:3] for count in counts if count[3]]
    assert row_counts(vocabulary_map(spark, sf_dir).drop("is_twin")) == row_counts(
        best_links
    )
