"""Test that word-by-word encoding matches full-text encoding."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from linkloom.llm import tokenizing
from linkloom.llm.corpus import tokenizer_file
from linkloom.llm.queries import WORD_VOCABULARY

REFERENCE_TOKENIZER = Tokenizer.from_file(tokenizer_file(WORD_VOCABULARY))
ENCODER = tokenizing._build_block_encoder(REFERENCE_TOKENIZER.to_str(), by_word=True)
# Lowercasing the dotted capital I adds a combining mark, which splits an alphabetic word in three.
FRAGMENTS = [*"   \n\xa0İΣé漢^7.", "Word", "'s", "</w>", "<|endoftext|>"]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join))
)
def test_word_level_encoding_matches_reference_tokenizer(texts):
    actual = ENCODER(pa.array(texts, pa.string()))
    assert actual.to_pylist() == [
        REFERENCE_TOKENIZER.encode(text).ids for text in texts
    ]
