from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import reference_token_ids, tokenizer_file
from tickertone.llm.tokens import CachingTokenizer

EDGE_CASE_STRINGS = [
    " ",
    "\n",
    "\t\r",
    "\x1c",
    "\x00",
    "\xa0",
    "\u2028",
    "\u0301",
    "e",
    "J\u030c",
    "ΟΔΟΣ",
]
EDGE_CASE_STRINGS += [
    "İ",
    "'s",
    "'",
    "12",
    "!?",
    "🙂",
    "<|endoftext|>",
    "<|end",
    "word",
    "日本語",
]
TEXTS = st.lists(
    st.one_of(st.sampled_from(EDGE_CASE_STRINGS), st.text(max_size=5)), max_size=12
).map("".join)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def named_tokenizer(request):
    tokenizer_json = tokenizer_file(request.param).read_text()
    return request.param, CachingTokenizer(tokenizer_json, cache_bytes=2000)


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_caching_tokenizer_matches_full_text_tokenization(named_tokenizer, texts):
    name, tokenizer = named_tokenizer
    tokens, offsets = tokenizer.encode(pa.array(["left out", *texts])[1:])
    actual = [tokens[start:end].tolist() for start, end in pairwise(offsets)]
    assert actual == [reference_token_ids(text, name)[:-1] for text in texts]
