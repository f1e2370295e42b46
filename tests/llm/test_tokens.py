"""Test token counting and byte-level BPE against each vocabulary's native tokenizer library."""

import base64
import json
import random
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from airsift.llm import byte_bpe
from airsift.llm.text import BoundedWordCache
from airsift.llm.token_counts import TokenCounter, count_merges, count_tokens
from airsift.llm.vocabularies import vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_column,
    generate_text,
    read_sample_texts,
    table,
    add_conflicting_columns,
)
from tests.support import assert_same_rows

RANKS_FILENAME = "byte_bpe_50k.tiktoken"


def tokenizer_test_texts(sample_dir: str) -> list[str | None]:
    rng = random.Random(0)
    fragments = [
        *" \n\t\r\x85\u00a0\u2003\u3000'sStdé1²!.İΣ\u0301\u2014",
        "'ll",
        "  ",
        "the",
        "<|endoftext|>",
    ]
    fuzz_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3000)
    ]
    code_point_text = " ".join(
        f"a{chr(code_point)}b {chr(code_point)}'s" for code_point in range(0x500)
    )
    return [
        *EDGE_CASE_TEXTS,
        *fuzz_texts,
        code_point_text,
        generate_text(1, 100_000),
        *read_sample_texts(sample_dir)[:150],
    ]


def load_tiktoken_encoding(name: str) -> tiktoken.Encoding:
    lines = Path(vocabulary_path(name)).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        name, pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def serialize_token_ranks(*tokens: bytes) -> bytes:
    tokens = [*(bytes([byte]) for byte in range(256)), *tokens]
    return b"\n".join(
        b"%s %d" % (base64.b64encode(token), rank) for rank, token in enumerate(tokens)
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_counts_match_huggingface_tokenizers(spark, sample_dir, name):
    texts = tokenizer_test_texts(sample_dir)
    path = vocabulary_path(name)
    tokenizer = Tokenizer.from_file(path)
    expected = [
        {
            "doc_id": doc_id,
            "n_bytes": len(text.encode()),
            "n_tokens": len(tokenizer.encode(text, add_special_tokens=False)),
        }
        for doc_id, text in enumerate(text or "" for text in texts)
    ]
    assert_same_rows(count_tokens(table(spark, texts), path), expected)


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    a, b, c, first, second = range(5)
    assert (
        count_merges(
            [a, b, c], [{b: 1}, {c: 0}, {}, {}, {c: 2}], [first, second, first]
        )
        == 1
    )
    merge_ranks = [{a: 0}, {}, {}, {b: 1}, {}]
    assert count_merges([a, a, a, b], merge_ranks, [first, second]) == 1
    assert count_merges([a, a, a, a, b], merge_ranks, [first, second]) == 3


def test_rejects_unsupported_tokenizer_config():
    config = json.loads(Path(vocabulary_path("word_bpe_49k.json")).read_text())
    config["model"]["ignore_merges"] = True
    with pytest.raises(ValueError, match="ignore_merges"):
        TokenCounter(json.dumps(config).encode())


def test_full_cache_evicts_entries_and_returns_correct_values():
    cache = BoundedWordCache(max_bytes=400)
    cache_misses = []

    def compute_lengths(words: list[bytes]) -> list[int]:
        cache_misses.extend(words)
        return [len(word) for word in words]

    for words in ([b"a", b"bb", b"a"], [b"bb", b"ccc"], [b"a"]):
        assert cache.lookup(words, compute_lengths) == [len(word) for word in words]
    assert cache_misses == [b"a", b"bb", b"ccc", b"a"]


@pytest.mark.parametrize("name", [RANKS_FILENAME, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_decode_to_original_text(spark, sample_dir, name):
    texts = tokenizer_test_texts(sample_dir)
    path = vocabulary_path(name)
    tokenizer = load_tiktoken_encoding(name)
    encoded = byte_bpe.encode(table(spark, texts), path)
    assert collect_column(encoded, "token_ids") == [
        tokenizer.encode_ordinary(text or "") for text in texts
    ]
    assert collect_column(byte_bpe.decode(encoded, path), "decoded") == [
        (text or "").encode() for text in texts
    ]


def test_token_ids_match_tiktoken_for_recent_unicode_characters():
    code_points = [*range(0x500, 0xD800), *range(0x10000, 0x40000, 7)]
    texts = [f"a{chr(code_point)}'s {chr(code_point)}1" for code_point in code_points]
    codec = byte_bpe.ByteCodec(Path(vocabulary_path(RANKS_FILENAME)).read_bytes())
    tokenizer = load_tiktoken_encoding(RANKS_FILENAME)
    ids, offsets = codec.encode(pa.array(texts).cast(pa.large_binary()))
    encoded = dict(zip(texts, np.split(ids, offsets[1:-1])))
    assert not [
        text
        for text in texts
        if encoded[text].tolist() != tokenizer.encode_ordinary(text)
    ]


def test_round_trip_packs_ids_as_32_bit_integers(spark):
    tokenizer = load_tiktoken_encoding(RANKS_FILENAME)
    expected = [
        {
            "doc_id": doc_id,
            "n_tokens": len(ids),
            "packed_ids": struct.pack(f"<{len(ids)}I", *ids),
            "decoded": text.encode(),
        }
        for doc_id, text in enumerate(text or "" for text in EDGE_CASE_TEXTS)
        for ids in [tokenizer.encode_ordinary(text)]
    ]
    assert_same_rows(
        byte_bpe.round_trip(
            table(spark, EDGE_CASE_TEXTS), vocabulary_path(RANKS_FILENAME)
        ),
        expected,
    )


def test_serialised_model_scores_pieces_by_negative_rank():
    model = SentencePieceProcessor(
        model_proto=byte_bpe.serialise_model(
            byte_bpe.parse_ranks(serialize_token_ranks(b"ab"))
        )
    )
    assert (model.vocab_size(), model.unk_id(), model.get_score(256)) == (
        258,
        257,
        -256,
    )
    assert model.normalize("  ﬁ ") == "  ﬁ "


def test_token_unreachable_by_merges_matches_only_whole_pre_tokens():
    ids, _ = byte_bpe.ByteCodec(serialize_token_ranks(b"abc")).encode(
        pa.array([b"abc", b"abca"])
    )
    assert ids.tolist() == [256, *b"abca"]


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ValueError, match="lacks"):
        byte_bpe.parse_ranks(b"YQ== 0")


@pytest.mark.parametrize(
    "operator, name",
    [(count_tokens, "word_bpe_49k.json"), (byte_bpe.encode, RANKS_FILENAME)],
)
def test_handles_edge_case_input(spark, operator, name):
    docs = table(spark, ["a b", "a b", "c", None], [1, 1, None, None])
    result = operator(
        add_conflicting_columns(docs, "n_tokens counts tokens token_ids"),
        vocabulary_path(name),
    )
    expected = [
        {"doc_id": doc_id, "n_tokens": count}
        for doc_id, count in [(1, 2), (1, 2), (None, 1), (None, 0)]
    ]
    assert_same_rows(result.select("doc_id", "n_tokens"), expected)
    assert operator(table(spark, []), vocabulary_path(name)).collect() == []


def test_null_token_ids_decode_to_empty_bytes(spark):
    tokens = spark.sql("SELECT 1L AS doc_id, CAST(NULL AS array<int>) AS token_ids")
    assert collect_column(
        byte_bpe.decode(tokens, vocabulary_path(RANKS_FILENAME)), "decoded"
    ) == [b""]
