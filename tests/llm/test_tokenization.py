from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skylull.llm.ragged import Ragged
from skylull.llm.tokenization import (
    TOKEN_ID,
    DocumentEncoder,
    SegmentCache,
    get_tokenizer_path,
)

EDGE_CASE_FRAGMENTS = [*" \t\n\v'.,!sJÉßµªİΣ7̸̌=", "'ll", "'s", "the", "<|endoftext|>"]
FRAGMENT_STRATEGY = (
    st.sampled_from(EDGE_CASE_FRAGMENTS)
    | st.characters(max_codepoint=255)
    | st.text(max_size=2)
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoder_and_library(request):
    path = get_tokenizer_path(request.param)
    return DocumentEncoder(Path(path).read_bytes(), 7), Tokenizer.from_file(path)


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(FRAGMENT_STRATEGY, max_size=20).map("".join), min_size=1, max_size=10
    )
)
def test_token_ids_match_reference_tokenizer(encoder_and_library, texts):
    encoder, tokenizer = encoder_and_library
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected


@pytest.mark.parametrize(("max_bytes", "calls"), [(10**6, "a bb c"), (0, "a bb c a")])
def test_word_is_resegmented_only_after_cache_overflow(max_bytes, calls):
    segmented_words = []

    def segment(words):
        segmented_words.extend(words)
        return [list(word.encode()) for word in words]

    cache = SegmentCache(max_bytes)
    cache.ids_of(pa.array(["a", "bb"]), segment)
    ids = Ragged.from_binary(cache.ids_of(pa.array(["c", "a"]), segment), TOKEN_ID)
    assert (
        ids.values.tolist() == [ord("c"), ord("a")] and segmented_words == calls.split()
    )
