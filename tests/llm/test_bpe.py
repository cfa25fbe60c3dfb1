"""Test BPE encoding and decoding against the ``tokenizers`` library."""

import os
import random
import string
from hashlib import sha256
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from terracetalk.llm import bpe
from terracetalk.llm.bpe import load_codec, with_decoded_text, with_token_ids
from terracetalk.llm.queries import TOKENIZER_FILE, load_corpus_codec, token_digests
from tests.llm.corpus import create_documents_df, with_clashing_columns
from tests.support import collect_rows, read_source_rows

# Synthetic fragments that exercise casing, accents, whitespace, repeats and special tokens.
TEXT_FRAGMENTS = [
    *[
        "a",
        "aa",
        "ha",
        "the",
        "ING",
        "'s",
        "'LL",
        "'",
        "!",
        "...",
        "7",
        "½",
        "ΟΔΟΣ",
        "İ",
        "ß",
        "ǅ",
    ],
    *["é", "̸", "K", "한", "하", "日本", "😀", "Ɤ", "࢏", "</w>"],
    *[" ", "\n", "\t", "\x0b", "\x00", "\x1c", "\x85", "\xa0", "\xad", " ", "​", "﻿"],
    *["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|", "|>"],
]


@pytest.fixture(scope="module")
def codec():
    return load_corpus_codec()


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    )

    def round_trip(text):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        return {"ids": ids, "decoded": tokenizer.decode(ids, skip_special_tokens=False)}

    return round_trip


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map("".join),
        max_size=4,
    )
)
def test_arbitrary_texts_match_reference(codec, library, texts):
    assert codec.round_trip(pa.array(texts, pa.string())).to_pylist() == list(
        map(library, texts)
    )


def test_latin_characters_match_reference_in_every_position(codec, library):
    texts = [f"{c} a{c}b {c}{c}! '{c} 1{c}" for c in map(chr, range(0x400))]
    assert codec.round_trip(pa.array(texts)).to_pylist() == list(map(library, texts))


def test_very_long_words_match_reference(codec, library):
    random_word = "".join(random.Random(1).choices(string.ascii_lowercase, k=20_000))
    texts = ["a" * 100_001, "ha" * 30_000, "!" * 4097, random_word]
    assert codec.round_trip(pa.array(texts)).to_pylist() == list(map(library, texts))


def test_unknown_ids_are_skipped(codec):
    ids = pa.array([[1], [0, None, -1, 10**6, 256], None, []], pa.list_(pa.int32()))
    assert codec.decode(ids[1:]).to_pylist() == ["! !</w>", "", ""]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        load_codec(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_edge_case_documents(spark, codec, library):
    rows = [
        (1, None),
        (2, ""),
        (3, "far" + " " * 5_000_000 + "end"),
        *[(None, "It's 42°")] * 2,
    ]
    df = with_clashing_columns(create_documents_df(spark, rows), "ids", "decoded")
    actual = with_decoded_text(with_token_ids(df, codec), codec)
    assert actual.columns == df.columns
    assert actual.select("ids", "decoded").toArrow().to_pylist() == [
        library(t) for _, t in rows
    ]
    assert with_token_ids(create_documents_df(spark, []), codec).collect() == []


def test_sample_document_digests_match_reference(spark, small_source, library):
    expected = []
    for doc_id, text, *_ in read_source_rows(small_source, "documents"):
        ids, decoded = library(text).values()
        digests = (
            sha256(data).hexdigest()
            for data in (np.array(ids, "<u4"), decoded.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert sorted(collect_rows(token_digests(spark, small_source))) == sorted(expected)


def test_latin_text_skips_regex_and_limits_binary_searches(codec, library):
    # Synthetic texts that put every Latin code point next to letters, digits, symbols and itself.
    chars = (chr(code_point) for code_point in range(0x300) if chr(code_point) != "'")
    texts = [f"{char} the{char}market {char}{char}1{char}!{char}" for char in chars]
    with (
        mock.patch.object(
            bpe.regex, "findall", wraps=bpe.regex.findall
        ) as regex_search,
        mock.patch.object(bpe, "find_sorted", wraps=bpe.find_sorted) as binary_search,
    ):
        assert codec.round_trip(pa.array(texts)).to_pylist() == list(
            map(library, texts)
        )
    assert not any(call.args[1] for call in regex_search.call_args_list)
    assert (
        sum(len(call.args[1]) for call in binary_search.call_args_list)
        < len("".join(texts)) / 2
    )
