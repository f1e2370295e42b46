"""Byte-level BPE backed by a SentencePiece model serialised directly from a rank file.

Each byte maps to one character and each token to a piece made of those characters, scored by its negative rank.
SentencePiece merges the adjacent pair that forms the highest-scoring piece, leftmost first, which matches the merge
order of rank files.
"""

import base64
import codecs
import struct
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from airsift.llm.arrays import (
    as_list,
    lengths_to_offsets,
    pack_sequences,
    unpack_sequences,
)
from airsift.llm.frames import select_id_and_text, apply_text_udf
from airsift.llm.text import (
    BoundedWordCache,
    is_latin,
    expand_token_ids,
    split_before_spaces,
)
from airsift.llm.vocabularies import read_vocabulary

# Pre-tokenization pattern used with the public rank files, applied before any merge.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes are mapped to characters starting at U+0100, none of which is special to SentencePiece.
_BYTE_ALPHABET = "".join(chr(0x100 + byte) for byte in range(256))
_TO_BYTES = {ord(char): byte for byte, char in enumerate(_BYTE_ALPHABET)}

# Field numbers and enum values from SentencePiece's protobuf model schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_TYPE = 1, 2, 3
_MODEL_TYPE = 3
_NORMALIZER_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5
_UNKNOWN_PIECE, _BPE_MODEL = 2, 2


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode each row to ``doc_id``, ``n_tokens`` and ``token_ids``, using a file of base64 tokens and their ranks.

    Special-token strings are treated as ordinary text. Null or empty text yields no tokens, and long text is never
    truncated. Rows are encoded independently, so null and duplicate ids pass through and empty input yields no
    rows. Other columns are ignored.
    """
    codec = ByteCodec(read_vocabulary(ranks_path))

    def encode_batch(texts: pa.Array) -> dict[str, object]:
        ids, offsets = codec.encode(texts)
        return {
            "n_tokens": np.diff(offsets),
            "token_ids": pa.ListArray.from_arrays(offsets, ids.view("<i4")),
        }

    tokens_col = apply_text_udf(encode_batch, "n_tokens long, token_ids array<int>")
    return (
        select_id_and_text(docs)
        .select("doc_id", tokens_col.alias("tokens"))
        .select("doc_id", "tokens.*")
    )


def decode(tokens_df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode each row's ``token_ids``, returning ``doc_id`` and the ``decoded`` bytes.

    A null list is treated as empty. A null or out-of-vocabulary token id raises an error.
    """
    codec = ByteCodec(read_vocabulary(ranks_path))

    @arrow_udf("binary")
    def decode_batch(token_ids: pa.Array) -> pa.Array:
        lengths = token_ids.value_lengths().fill_null(0).to_numpy()
        return codec.decode(
            token_ids.flatten().fill_null(-1).to_numpy(), lengths_to_offsets(lengths)
        )

    return tokens_df.select("doc_id", decode_batch("token_ids").alias("decoded"))


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """:func:`encode` and :func:`decode` in one pass, returning ``doc_id``, ``n_tokens``, ``packed_ids`` and ``decoded``.

    ``packed_ids`` holds little-endian unsigned 32-bit integers, the format that training data loaders memory-map.
    """
    codec = ByteCodec(read_vocabulary(ranks_path))

    def round_trip_batch(texts: pa.Array) -> dict[str, object]:
        ids, offsets = codec.encode(texts)
        return {
            "n_tokens": np.diff(offsets),
            "packed_ids": pack_sequences(ids, offsets),
            "decoded": codec.decode(ids, offsets),
        }

    tokens_col = apply_text_udf(
        round_trip_batch, "n_tokens long, packed_ids binary, decoded binary"
    )
    return (
        select_id_and_text(docs)
        .select("doc_id", tokens_col.alias("tokens"))
        .select("doc_id", "tokens.*")
    )


class ByteCodec:
    """Encodes and decodes batches of texts. Within a task, each distinct word is encoded once and cached."""

    def __init__(self, rank_data: bytes):
        self._model = SentencePieceProcessor(
            model_proto=serialise_model(parse_ranks(rank_data))
        )
        pieces = self._model.id_to_piece(list(range(self._model.unk_id())))
        self._whole = {piece: (rank,) for rank, piece in enumerate(pieces)}
        self._spellings = pa.array(
            [piece.translate(_TO_BYTES).encode("latin-1") for piece in pieces]
        )
        self._latin_pattern = regex.compile(SPLIT_PATTERN)
        self._splitter = Split(Regex(SPLIT_PATTERN), "isolated")
        self._words = BoundedWordCache()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the offsets of each text."""
        words = split_before_spaces(texts)
        distinct_words, word_indices = words.distinct()
        return expand_token_ids(
            self._words.lookup(as_list(distinct_words), self._encode_words),
            word_indices,
            words.bounds,
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        data, token_offsets = unpack_sequences(self._spellings.take(ids), np.uint8)
        return pack_sequences(data, token_offsets[offsets])

    def _split(self, word: str) -> list[str]:
        """Pre-tokenize a word, using the faster ``regex`` module only for Latin text.

        ``regex`` recognises newer Unicode letters than tokenizer libraries do, which would change the split points.
        """
        if is_latin(word):
            return self._latin_pattern.findall(word)
        return [match for match, _ in self._splitter.pre_tokenize_str(word)]

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        matches = [self._split(word.decode(errors="replace")) for word in words]
        pre_tokens = [
            _bytes_to_unicode(match.encode()) for match in chain.from_iterable(matches)
        ]
        # A pre-token that is in the vocabulary is one token, even if no sequence of merges produces it.
        vocab_hits = list(map(self._whole.get, pre_tokens))
        merged = iter(
            self._model.encode(
                [text for text, ids in zip(pre_tokens, vocab_hits) if not ids],
                num_threads=1,
            )
        )
        encoded = [ids or next(merged) for ids in vocab_hits]
        offsets = lengths_to_offsets(list(map(len, encoded)))[
            lengths_to_offsets(list(map(len, matches)))
        ]
        return as_list(
            pack_sequences(np.fromiter(chain.from_iterable(encoded), "<u4"), offsets)
        )


def parse_ranks(rank_data: bytes) -> list[bytes]:
    """Parse a rank file into tokens sorted by rank. Ranks must be contiguous from 0, and every byte needs a token."""
    ranked = sorted(
        (int(rank), base64.b64decode(token))
        for token, rank in map(bytes.split, rank_data.splitlines())
    )
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError("the ranks have gaps or repeats")
    if len({token for _, token in ranked if len(token) == 1}) != 256:
        raise ValueError("the vocabulary lacks a token for some byte")
    return [token for _, token in ranked]


def serialise_model(tokens: list[bytes]) -> bytes:
    """Serialise a SentencePiece model whose piece ids are the token ranks. An unused ``<unk>`` piece comes last."""
    pieces = [
        _encode_protobuf_message(
            {_PIECE_TEXT: _bytes_to_unicode(token), _PIECE_SCORE: -float(rank)}
        )
        for rank, token in enumerate(tokens)
    ]
    pieces.append(
        _encode_protobuf_message({_PIECE_TEXT: "<unk>", _PIECE_TYPE: _UNKNOWN_PIECE})
    )
    normalizer_spec = {
        _NORMALIZER_NAME: "identity",
        _ADD_DUMMY_PREFIX: 0,
        _REMOVE_EXTRA_SPACES: 0,
        _ESCAPE_SPACES: 0,
    }
    settings = {
        _TRAINER: _encode_protobuf_message({_MODEL_TYPE: _BPE_MODEL}),
        _NORMALIZER: _encode_protobuf_message(normalizer_spec),
    }
    return b"".join(
        _encode_protobuf_message({_PIECES: piece}) for piece in pieces
    ) + _encode_protobuf_message(settings)


def _bytes_to_unicode(data: bytes) -> str:
    return codecs.charmap_decode(data, "strict", _BYTE_ALPHABET)[0]


def _encode_protobuf_message(fields: dict[int, int | float | str | bytes]) -> bytes:
    """Encode values keyed by field number in the protobuf wire format."""
    parts = []
    for field_number, value in fields.items():
        if isinstance(value, int):
            parts += [_encode_varint(field_number << 3), _encode_varint(value)]
        elif isinstance(value, float):
            parts += [_encode_varint(field_number << 3 | 5), struct.pack("<f", value)]
        else:
            payload = value.encode() if isinstance(value, str) else value
            parts += [
                _encode_varint(field_number << 3 | 2),
                _encode_varint(len(payload)),
                payload,
            ]
    return b"".join(parts)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
