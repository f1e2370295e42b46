"""Byte-pair encoding (BPE) token counts, using a heap and a linked list without materializing token sequences."""

import json
import re
from collections.abc import Iterable
from heapq import heapify, heappop, heappush
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from airsift.llm.arrays import as_list, lengths_to_offsets, segment_sums
from airsift.llm.frames import select_id_and_text, apply_text_udf
from airsift.llm.text import BoundedWordCache, is_latin, split_before_spaces
from airsift.llm.vocabularies import read_vocabulary

_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes`` and ``n_tokens``, using a byte-level BPE ``tokenizers`` file.

    No special tokens are added, and each one already in the text counts as one token. Null or empty text has zero bytes
    and tokens. Long texts are not truncated, and a word of n bytes takes O(n log n) steps. Rows are processed
    independently, so null and duplicate ids pass through and empty input returns no rows. Other columns are ignored.
    """
    counts = apply_text_udf(
        TokenCounter(read_vocabulary(tokenizer_path)), "n_bytes long, n_tokens long"
    )
    return (
        select_id_and_text(docs)
        .select("doc_id", counts.alias("counts"))
        .select("doc_id", "counts.*")
    )


def count_merges(
    symbols: list[int], merge_ranks: list[dict[int, int]], merged_ids: list[int]
) -> int:
    """Count the BPE merges that apply to ``symbols``, mutating it. Merges apply by lowest rank, then leftmost position.

    ``merge_ranks[left][right]`` is the rank of a pair, and ``merged_ids[rank]`` is the resulting symbol. Stale heap
    entries are deleted lazily: they stay in the heap and are skipped when popped.
    """
    size = len(symbols)
    ranks = [merge_ranks[left].get(right) for left, right in pairwise(symbols)] + [None]
    heap = [(rank, index) for index, rank in enumerate(ranks) if rank is not None]
    heapify(heap)
    next_indices = list(range(1, size + 1))
    prev_indices = list(range(-1, size))
    num_merges = 0
    while heap:
        rank, left = heappop(heap)
        if ranks[left] != rank:
            continue
        num_merges += 1
        prev_index, right = prev_indices[left], next_indices[left]
        symbols[left] = merged_id = merged_ids[rank]
        next_indices[left] = next_index = next_indices[right]
        prev_indices[next_index], ranks[right] = left, None
        ranks[left] = rank = (
            merge_ranks[merged_id].get(symbols[next_index])
            if next_index < size
            else None
        )
        if rank is not None:
            heappush(heap, (rank, left))
        if prev_index >= 0:
            ranks[prev_index] = rank = merge_ranks[symbols[prev_index]].get(merged_id)
            if rank is not None:
                heappush(heap, (rank, prev_index))
    return num_merges


class TokenCounter:
    """Counts the tokens in blocks of texts. Split and merge results are cached per distinct word within a task."""

    def __init__(self, tokenizer_json: bytes):
        config = json.loads(tokenizer_json)
        _check_supported(config)
        model = config["model"]
        vocabulary = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._merges = [{} for _ in range(max(vocabulary.values()) + 1)]
        for rank, (left, right) in enumerate(pairs):
            self._merges[vocabulary[left]][vocabulary[right]] = rank
        self._products = [vocabulary[left + right] for left, right in pairs]

        alphabet = _byte_alphabet()
        self._inner_symbols = [vocabulary[char] for char in alphabet]
        self._last_symbols = [vocabulary[char + word_suffix] for char in alphabet]
        self._to_bytes = {ord(char): byte for byte, char in enumerate(alphabet)}

        # The tokenizers library is only used for normalization and pre-tokenization, so load it with an empty model.
        self._library = Tokenizer.from_str(
            json.dumps(config | {"model": {"type": "BPE", "vocab": {}, "merges": []}})
        )
        self._latin_pattern = (pattern := _latin_pattern(config)) and regex.compile(
            pattern
        )
        special_tokens = sorted(
            (token["content"].encode() for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._specials = re.compile(
            b"|".join(map(re.escape, special_tokens)) or b"(?!)"
        )
        self._special_leads = bytes(token[0] for token in special_tokens)
        self._words = BoundedWordCache()
        self._pre_tokens = BoundedWordCache()

    def __call__(self, texts: pa.Array) -> dict[str, object]:
        # A special token terminates the preceding text segment, so the whitespace before it must not be split.
        words = split_before_spaces(texts, unless_next=self._special_leads)
        distinct_words, word_indices = words.distinct()
        counts = np.array(
            self._words.lookup(as_list(distinct_words), self._count_words), np.int64
        )
        return {
            "n_bytes": pc.binary_length(texts),
            "n_tokens": segment_sums(counts[word_indices], words.bounds),
        }

    def _count_words(self, words: list[bytes]) -> list[int]:
        pre_tokens = []
        special_counts = np.zeros(len(words), np.int64)
        for index, word in enumerate(words):
            if self._specials.search(word):
                parts = self._specials.split(word)
                pre_tokens.append(
                    [pre_token for part in parts for pre_token in self._split(part)]
                )
                special_counts[index] = len(parts) - 1
            else:
                pre_tokens.append(self._split(word))
        counts = np.array(
            self._pre_tokens.lookup(list(chain.from_iterable(pre_tokens)), self._merge),
            np.int64,
        )
        return (
            segment_sums(counts, lengths_to_offsets(list(map(len, pre_tokens))))
            + special_counts
        ).tolist()

    def _split(self, word: bytes) -> list[bytes]:
        text = word.decode(errors="replace")
        if self._latin_pattern and is_latin(text):
            return [
                match.encode() for match in self._latin_pattern.findall(text.lower())
            ]
        normalizer = self._library.normalizer
        pre_tokens = self._library.pre_tokenizer.pre_tokenize_str(
            normalizer.normalize_str(text) if normalizer else text
        )
        return [
            pre_token.translate(self._to_bytes).encode("latin-1")
            for pre_token, _ in pre_tokens
        ]

    def _merge(self, pre_tokens: list[bytes]) -> Iterable[int]:
        inner_symbols = self._inner_symbols
        last_symbols = self._last_symbols
        for pre_token in pre_tokens:
            symbols = [inner_symbols[byte] for byte in pre_token]
            symbols[-1] = last_symbols[pre_token[-1]]
            yield len(pre_token) - count_merges(symbols, self._merges, self._products)


def _byte_alphabet() -> list[str]:
    """Return the byte-to-character mapping: visible Latin-1 maps to itself, and other bytes map to U+0100 onward."""
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return [
        chr(0x100 + remapped_bytes.index(byte) if byte in remapped_bytes else byte)
        for byte in range(256)
    ]


def _get_pretokenizers(config: dict) -> list[dict]:
    pre_tokenizer = config["pre_tokenizer"] or {"type": None}
    return pre_tokenizer.get("pretokenizers", [pre_tokenizer])


def _check_supported(config: dict) -> None:
    model = config["model"]
    last_pre_tokenizer = _get_pretokenizers(config)[-1]
    if "merges" not in model or last_pre_tokenizer["type"] != "ByteLevel":
        raise ValueError("the tokenizer is not a byte-level BPE")
    unsupported_options = (
        "dropout",
        "ignore_merges",
        "continuing_subword_prefix",
        "add_prefix_space",
        "lstrip",
        "rstrip",
    )
    for component in (model, last_pre_tokenizer, *config["added_tokens"]):
        if enabled_options := [
            option
            for option in (*unsupported_options, "single_word")
            if component.get(option)
        ]:
            raise ValueError(
                f"the tokenizer uses {enabled_options[0]}, which is not supported"
            )


def _latin_pattern(config: dict) -> str | None:
    """Return the split regex if the tokenizer only lowercases and extracts matches, so library calls can be skipped."""
    splitter, *rest = _get_pretokenizers(config)
    lowercases = (config["normalizer"] or {}).get(
        "normalizers"
    ) == _LOWERCASE_NORMALIZERS
    extracts_matches = (
        splitter.get("invert")
        and splitter["behavior"] == "Removed"
        and len(rest) == 1
        and not rest[0]["use_regex"]
    )
    return splitter["pattern"]["Regex"] if lowercases and extracts_matches else None
