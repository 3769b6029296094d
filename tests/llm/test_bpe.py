import hashlib
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kinword.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE)


@pytest.fixture(scope="module")
def vocabulary():
    with open(PATH, encoding="utf-8") as file:
        return bpe.Vocabulary(file.read())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def agrees(vocabulary, library, text):
    packed = vocabulary.encode_all([text])[0]
    ids = library.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(packed, "<u4").tolist() == ids
    assert vocabulary.decode(packed) == library.decode(ids, skip_special_tokens=False) == text


@settings(max_examples=300, deadline=None)
@given(st.text(st.characters(exclude_categories=["Cs"]), max_size=60) | st.text("ab the'sré \n\t0123", max_size=60))
def test_any_text_is_encoded_as_the_library_does(vocabulary, library, text):
    agrees(vocabulary, library, text)


@pytest.mark.parametrize(
    "text",
    ["", " ", "a" * 700, "<|endoftext|>", "x <|endoftext|>y<|endoftext|><|endoftext|>", "end \u0085\u001c  of\r\n\r\n", "日本語" * 90],
)
def test_odd_texts(vocabulary, library, text):
    agrees(vocabulary, library, text)


def test_long_texts_are_cut_between_words(vocabulary, library, monkeypatch):
    monkeypatch.setattr(bpe, "GROUP_CHARS", 50)
    agrees(vocabulary, library, "It's a  long   text, isn't it?\n\n And on it goes " * 20 + "x" * 300 + "  \n z")


def test_known_words_may_be_forgotten(vocabulary, library, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 0)
    agrees(vocabulary, library, "one two three")
    agrees(vocabulary, library, "four five one")


def test_every_row_gives_a_row(spark):
    docs = spark.createDataFrame(
        [(1, "the cat", "a"), (1, "the cat", "b"), (None, None, "c"), (2, "", None)], "doc_id bigint, text string, ids string"
    )
    got = sorted(bpe.token_digests(docs).collect(), key=lambda r: (r[0] is not None, r[0] or 0))
    empty = hashlib.sha256(b"").hexdigest()
    assert [(r.doc_id, r.n_tokens) for r in got] == [(None, 0), (1, 2), (1, 2), (2, 0)]
    assert got[0].ids_sha256 == got[0].decoded_sha256 == got[3].ids_sha256 == empty
    assert got[1].decoded_sha256 == hashlib.sha256(b"the cat").hexdigest()
    assert bpe.token_digests(docs.limit(0)).collect() == []
