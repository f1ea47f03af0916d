"""Byte-pair encoding (BPE) with a backtracking encoder and an offset-table decoder.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible,
meaning that the pair's own text encodes to exactly those two tokens. The encoder therefore does
not replay merges. It takes the longest Aho-Corasick match at each position, falls back to shorter
tokens if that match is incompatible with the previous token, and backtracks from dead ends. No
position is entered twice, so the running time is linear in the text length.
"""

import json
import math
import sys
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import arrays, texts

# The byte-level pre-tokenization regex. It splits text into pieces, which merges never cross.
PIECE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_LETTERS_AND_DIGITS = r"[\p{L}\p{N}]+"
_BATCH_BYTES = 2 << 20
_PIECE_CACHE_SIZE = 1 << 18
_PAIR_CACHE_SIZE = 1 << 18


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary.

    Attributes:
        spellings: The bytes of each token, indexed by token id.
        merges: The left, right and merged token ids of each merge, in rank order.
        special: The ids of special tokens: strings that always encode to a single token.
        unassigned: Letters and digits newer than the Unicode version of the ``tokenizers``
            library, which pre-tokenizes them as symbols.
    """

    spellings: list[bytes]
    merges: list[tuple[int, int, int]]
    special: dict[str, int]
    unassigned: str = ""

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Load a tokenizer JSON file, rejecting settings that would change the encoding."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_spec(spec)
        token_to_id = spec["model"]["vocab"]
        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        char_to_byte = _build_char_to_byte_map()
        id_to_bytes = {
            token: bytes(map(char_to_byte.get, name))
            for name, token in token_to_id.items()
        }
        id_to_bytes |= {token: name.encode() for name, token in special_tokens.items()}
        pairs = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        return cls(
            [id_to_bytes.get(token, b"") for token in range(max(id_to_bytes) + 1)],
            [
                (token_to_id[left], token_to_id[right], token_to_id[left + right])
                for left, right in pairs
            ],
            special_tokens,
            _find_chars_unassigned_in_library(),
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each row's full ``text`` without a shuffle, returning ``doc_id`` and ``token_ids``.

    Null or empty text yields no tokens. Duplicate rows and null ids are preserved; other columns
    are ignored.

    Args:
        with_decoded: Also decode the token ids into a ``decoded`` column in the same pass.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vars(vocabulary))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_vocab = Vocabulary(**broadcast_vocab.value)
        encoder = Encoder(local_vocab)
        decoder = Decoder(local_vocab.spellings)
        for batch in texts.limit_batch_bytes(batches, _BATCH_BYTES):
            columns = {
                "doc_id": batch["doc_id"],
                "token_ids": encoder.encode(batch["text"]),
            }
            if with_decoded:
                columns["decoded"] = decoder.decode(columns["token_ids"])
            yield pa.record_batch(columns)

    schema = "doc_id long, token_ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    input_df = docs.select(
        F.col("doc_id").cast("long"), texts.sanitize_utf8("text").alias("text")
    )
    return input_df.mapInArrow(encode_batches, schema)


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``token_ids``, returning ``doc_id`` and ``text``.

    Null lists, null token ids and unknown token ids decode to the empty string. Invalid UTF-8 is
    replaced with U+FFFD.
    """
    decoder = Decoder(vocabulary.spellings)

    @F.arrow_udf("string")
    def decode_tokens(token_ids: pa.Array) -> pa.Array:
        return decoder.decode(token_ids)

    return encoded_df.select("doc_id", decode_tokens("token_ids").alias("text"))


class Encoder:
    """Per-task BPE encoder. Token pair compatibility is computed lazily and cached."""

    def __init__(self, vocabulary: Vocabulary):
        token_strings = [
            token_bytes.decode("latin-1") for token_bytes in vocabulary.spellings
        ]
        self._lengths = list(map(len, token_strings))
        self._merge_rank: dict[tuple[int, int], int] = {}
        self._parts: dict[int, tuple[int, int]] = {}
        self._rank = {
            token: -1 for token, length in enumerate(self._lengths) if length == 1
        }
        for rank, (left, right, token) in enumerate(vocabulary.merges):
            # Skip unreachable merges, whose two tokens can never be adjacent.
            if (
                left in self._rank
                and right in self._rank
                and self._stay_apart(left, right)
            ):
                self._merge_rank[left, right] = self._rank[token] = rank
                self._parts[token] = left, right

        self._automaton = ahocorasick.Automaton()
        for token in self._rank:
            self._automaton.add_word(
                token_strings[token], (token, self._lengths[token] - 1)
            )
        self._automaton.make_automaton()
        self._shorter = {
            token: self._longest_prefix(token_strings[token]) for token in self._rank
        }

        self._special = vocabulary.special
        self._split_special = regex.compile(
            r"(\L<names>)", names=list(self._special)
        ).split
        self._pattern = regex.compile(PIECE_PATTERN)
        self._unassigned = frozenset(vocabulary.unassigned)
        self._as_symbols = dict.fromkeys(map(ord, vocabulary.unassigned), "#")
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
        self._encode_piece = lru_cache(_PIECE_CACHE_SIZE)(self._backtrack)

    def encode(self, batch: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Each distinct word is encoded only once."""
        words, text_offsets = _split_before_spaces(batch)
        dict_array = words.dictionary_encode()
        encoded_words = list(
            map(self._encode_word, dict_array.dictionary.to_numpy(zero_copy_only=False))
        )
        tokens = np.frombuffer(b"".join(encoded_words), np.int32)
        token_counts = (
            np.fromiter(map(len, encoded_words), np.int64, len(encoded_words))
            // tokens.itemsize
        )
        word_ids = dict_array.indices.to_numpy()
        flat_tokens = tokens[
            arrays.concat_ranges(
                arrays.offsets(token_counts)[word_ids], token_counts[word_ids]
            )
        ]
        list_offsets = arrays.offsets(token_counts[word_ids])[text_offsets]
        return pa.ListArray.from_arrays(list_offsets.astype(np.int32), flat_tokens)

    def _encode_word(self, word: str) -> bytes:
        all_assigned = word.isascii() or self._unassigned.isdisjoint(word)
        only_letters = all_assigned and word.removeprefix(" ").isalpha()
        if only_letters and not any(map(word.__contains__, self._special)):
            return self._encode_piece(word)
        pre_tokenize = (
            self._pattern.findall if all_assigned else self._pieces_with_symbols
        )
        return b"".join(
            (
                array("i", [self._special[part]]).tobytes()
                if part in self._special
                else b"".join(map(self._encode_piece, pre_tokenize(part)))
            )
            for part in (self._split_special(word) if self._special else [word])
        )

    def _pieces_with_symbols(self, text: str) -> list[str]:
        matches = self._pattern.finditer(text.translate(self._as_symbols))
        return [text[match.start() : match.end()] for match in matches]

    def _backtrack(self, piece: str) -> bytes:
        """Encode one piece and return its token ids as packed int32 bytes."""
        lengths = self._lengths
        prefix_token = self._shorter
        is_compatible = self._compatible
        byte_string = piece.encode().decode("latin-1")
        size = len(byte_string)
        longest_match = [None] * (size + 1)
        for last_index, (token, start_distance) in self._automaton.iter(byte_string):
            longest_match[last_index - start_distance] = token

        tokens, dead_ends = [], set()
        position, token = 0, longest_match[0]
        while position < size:
            if token is None:
                dead_ends.add(position)
                position -= lengths[tokens[-1]]
                token = prefix_token[tokens.pop()]
            elif (end := position + lengths[token]) in dead_ends or (
                tokens and not is_compatible(tokens[-1], token)
            ):
                token = prefix_token[token]
            else:
                tokens.append(token)
                position, token = end, longest_match[end]
        return array("i", tokens).tobytes()

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no merge crosses the token boundary, undoing adjacent merges latest first."""
        rank_limit = math.inf
        while self._merge_rank.get((left, right), math.inf) >= rank_limit:
            if self._rank[left] > self._rank[right]:
                rank_limit = self._rank[left]
                left = self._parts[left][1]
            elif right in self._parts:
                # When two merges have equal rank, the leftmost is applied first.
                rank_limit = self._rank[right] + 1
                right = self._parts[right][0]
            else:
                return True
        return False

    def _longest_prefix(self, token_string: str) -> int | None:
        for size in range(len(token_string) - 1, 0, -1):
            if entry := self._automaton.get(token_string[:size], None):
                return entry[0]
        return None


class Decoder:
    """BPE decoder backed by a contiguous buffer of token bytes and a table of start offsets."""

    _ROWS_AT_ONCE = 128

    def __init__(self, token_bytes: list[bytes]):
        self._block = np.frombuffer(b"".join(token_bytes), np.uint8)
        # Append a zero-length sentinel entry that all unknown ids map to.
        self._lengths = np.array([*map(len, token_bytes), 0])
        self._offsets = arrays.offsets(self._lengths)

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        starts = range(0, len(token_ids), self._ROWS_AT_ONCE)
        chunks = (
            self._spell(token_ids[start : start + self._ROWS_AT_ONCE])
            for start in starts
        )
        return pa.array([text for chunk in chunks for text in chunk], pa.string())

    def _spell(self, token_ids: pa.ListArray) -> list[str]:
        unknown_id = len(self._lengths) - 1
        tokens = token_ids.flatten().fill_null(unknown_id).to_numpy()
        tokens = np.where((tokens < 0) | (tokens > unknown_id), unknown_id, tokens)
        lengths = self._lengths[tokens]
        text_bytes = self._block[
            arrays.concat_ranges(self._offsets[tokens], lengths)
        ].tobytes()
        tokens_per_row = pc.list_value_length(token_ids).fill_null(0).to_numpy()
        bounds = arrays.offsets(lengths)[arrays.offsets(tokens_per_row)]
        return [
            text_bytes[start:end].decode(errors="replace")
            for start, end in zip(bounds, bounds[1:])
        ]


def _split_before_spaces(batch: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words with their leading space; return the words and per-text offsets.

    A space adjacent to a visible ASCII character always starts a piece, so no piece is split.
    """
    _, byte_offsets, data = (
        batch.cast(pa.large_string()).take(np.arange(len(batch))).buffers()
    )
    byte_offsets = np.frombuffer(byte_offsets, np.int64, len(batch) + 1)
    content = np.frombuffer(data, np.uint8, byte_offsets[-1])
    is_visible = np.pad((content > 0x20) & (content < 0x7F), 1)
    is_boundary = np.append(
        (content == 0x20) & (is_visible[:-2] | is_visible[2:]), True
    )
    is_boundary[byte_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), data
    )
    return words, np.searchsorted(word_offsets, byte_offsets)


def _find_chars_unassigned_in_library() -> str:
    """Return the characters that ``regex`` treats as letters or digits but ``tokenizers`` doesn't."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    regex_alnum_chars = "".join(regex.findall(_LETTERS_AND_DIGITS, all_chars))
    normalizer = tokenizers.normalizers.Replace(
        tokenizers.Regex(_LETTERS_AND_DIGITS), " "
    )
    return normalizer.normalize_str(regex_alnum_chars).replace(" ", "")


def _build_char_to_byte_map() -> dict[str, int]:
    """Map vocabulary characters to bytes: visible bytes are literal, the rest start at U+0100."""
    visible_bytes = [byte for byte in range(0x21, 0x100) if chr(byte).isprintable()]
    remapped_bytes = [byte for byte in range(0x100) if byte not in visible_bytes]
    return {chr(byte): byte for byte in visible_bytes} | {
        chr(0x100 + index): byte for index, byte in enumerate(remapped_bytes)
    }


def _validate_byte_level_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    if model["type"] != "BPE" or pre_tokenizer.get("type") != "ByteLevel":
        raise ValueError("only byte-level BPE vocabularies are supported")
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported = {option: model.get(option) for option in model_options} | {
        "normalizer": spec.get("normalizer"),
        "add_prefix_space": pre_tokenizer.get("add_prefix_space"),
        "use_regex=false": not pre_tokenizer.get("use_regex", True),
        "added tokens that involve spaces": any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or " " in token["content"]
            for token in spec["added_tokens"]
        ),
    }
    if enabled := [name for name, value in unsupported.items() if value]:
        raise ValueError(f"unsupported tokenizer settings: {', '.join(enabled)}")
