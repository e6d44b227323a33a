from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from curbflow.llm.arrays import factorize
from curbflow.llm.contexts import WordTokenizer
from curbflow.llm.words import WordBuffer
from tests.llm.support import split_words


def hash_words(*texts: str) -> list[int]:
    return WordBuffer.of(pa.array(texts), fold_case=False).hashes().tolist()


def test_word_hash_depends_on_every_byte_and_length():
    words = {"a" * length for length in range(1, 100)}
    words |= {
        word[:i] + "b" + word[i + 1 :] for word in words for i in range(len(word))
    }
    words |= {word + "\0" for word in words}
    assert len(set(hash_words(" ".join(words)))) == len(words)


def test_word_hash_is_independent_of_adjacent_words():
    words = ["x" * length for length in (1, 7, 8, 9, 63, 64, 65, 5000)]
    isolated_hashes = [hash_words(word)[0] for word in words]
    assert (
        hash_words("\t".join(words), "", "  ".join(words[::-1]))
        == isolated_hashes + isolated_hashes[::-1]
    )


@given(st.lists(st.text("abAé\0 \n", max_size=40), min_size=1, max_size=8))
def test_token_counts_match_word_counts(texts):
    tokens = WordTokenizer().tokens(pa.array(texts))
    expected = Counter(word for text in texts for word in [*split_words(text), " "])
    assert sorted(np.bincount(tokens.index)) == sorted(expected.values())


@given(st.lists(st.integers(0, 20) | st.integers(0, 2**62)))
def test_factorize_assigns_codes_in_ascending_key_order(keys):
    unique_keys, codes = factorize(np.array(keys, np.int64))
    assert unique_keys.tolist() == sorted(set(keys))
    assert unique_keys[codes].tolist() == keys
