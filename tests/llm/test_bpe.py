"""Test the backtracking BPE encoder against ``tokenizers`` and a sequential merge reference."""

import hashlib
import os
import unicodedata

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import create_documents_df, with_conflicting_columns
from tests.support import sorted_rows, rows_of
from tillhouse.llm import bpe, queries

# Synthetic inputs that cover tokenizer edge cases.
EDGE_CASE_TEXTS = [
    "",
    " ",
    "it's  they'll\t\tI'M 'd\n\n  end  ",
    "a<|endoftext|> b <|endoftext|><|endoftext|>  <|endoftext|",
    "naïve café\u00a0 né\u2003 été 漢字 🙂\x00\x1c\x85 x",
    "=" * 1001 + " " + "ab" * 3000,
]
TEXT_STRATEGY = st.text("ab't e\n\t 1.=é\u00a0\u3000\u088f") | st.text()


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_standard_vocabulary()


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return bpe.Encoder(vocabulary)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


def encode_with_library(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=300, derandomize=True, database=None)
@given(st.lists(TEXT_STRATEGY))
def test_batch_encoding_matches_library(encoder, library, batch):
    expected = [encode_with_library(library, text) for text in batch]
    assert encoder.encode(pa.array(["x", *batch])).to_pylist()[1:] == expected


def test_recent_unicode_characters_tokenize_like_library(encoder, library):
    unassigned_chars = [
        chr(code) for code in range(0x110000) if unicodedata.category(chr(code)) == "Cn"
    ]
    batch = [
        f"{char}'s a{char}1"
        for char in regex.findall(r"[\p{L}\p{N}]", "".join(unassigned_chars))
    ]
    expected = [
        encoding.ids
        for encoding in library.encode_batch(batch, add_special_tokens=False)
    ]
    assert encoder.encode(pa.array(batch, pa.string())).to_pylist() == expected


@settings(deadline=None, max_examples=200, derandomize=True, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), max_size=12),
    st.text("ab"),
)
def test_backtracking_matches_sequential_merges_for_any_vocabulary(
    merge_candidates, text
):
    token_bytes, merges = [b"a", b"b"], []
    for left, right in merge_candidates:
        left = left % len(token_bytes)
        right = right % len(token_bytes)
        if token_bytes[left] + token_bytes[right] not in token_bytes:
            merges.append((left, right, len(token_bytes)))
            token_bytes.append(token_bytes[left] + token_bytes[right])
    tokens = ["ab".index(char) for char in text]
    for left, right, merged in merges:
        for i in range(len(tokens)):
            if tokens[i : i + 2] == [left, right]:
                tokens[i : i + 2] = [merged]
    encoded = bpe.Encoder(bpe.Vocabulary(token_bytes, merges, {})).encode(
        pa.array([text])
    )
    assert encoded.to_pylist() == [tokens]


def test_edge_case_rows_round_trip(spark, vocabulary, library):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (9, None), (9, None)]
    encoded_df = bpe.encode(
        with_conflicting_columns(create_documents_df(spark, rows)), vocabulary
    )
    assert rows_of(encoded_df) == sorted_rows(
        (doc_id, encode_with_library(library, text)) for doc_id, text in rows
    )
    assert rows_of(bpe.decode(encoded_df, vocabulary)) == sorted_rows(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_decoding_invalid_token_ids_matches_library(vocabulary, library):
    partial_char_ids = encode_with_library(library, "漢")[:1]
    id_lists = [partial_char_ids + [64], [64, 99_999, 65], []]
    decoded = bpe.Decoder(vocabulary.spellings).decode(
        pa.array([*id_lists, None, [None, -1, 64]])
    )
    assert decoded.to_pylist() == [*map(library.decode, id_lists), "", "a"]


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError):
        bpe.Vocabulary.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def test_query_digests_match_library(spark, small_dir, library):
    def build_expected_row(doc_id, text):
        ids = encode_with_library(library, text)
        hash_inputs = ",".join(map(str, ids)), library.decode(
            ids, skip_special_tokens=False
        )
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    docs = rows_of(queries.read(spark, small_dir, "documents"), "doc_id", "text")
    assert rows_of(queries.token_digests(spark, small_dir)) == [
        build_expected_row(*doc) for doc in docs
    ]
