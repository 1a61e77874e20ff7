"""Token counts against the library that the vocabulary file belongs to."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from wreckyard.llm.tokens import VOCABULARY, MergeTable, token_counter

tokenizers = pytest.importorskip("tokenizers")
PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), VOCABULARY)
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR has no vocabulary")


@pytest.fixture(scope="module")
def both():
    return token_counter(MergeTable.read(PATH)), tokenizers.Tokenizer.from_file(PATH)


def test_odd_texts(both):
    count, library = both
    texts = ["", " ", "aaaaaaaaaaaaa", "don't  stop\n\n now", "<|endoftext|>a<|endoftext|>", "東京 é 😀", "1234567 " * 50, "ab" * 5000]
    assert count([None, *texts]) == [0, *(len(library.encode(t, add_special_tokens=False).ids) for t in texts)]


@settings(max_examples=200, deadline=None)
@given(text=st.text(alphabet=st.sampled_from("aabcdeth  \n\t'.,<|>019éß東")))
def test_random_texts(both, text):
    count, library = both
    assert count([text]) == [len(library.encode(text, add_special_tokens=False).ids)]
