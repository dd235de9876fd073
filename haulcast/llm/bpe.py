"""Byte-pair encoding (BPE) in time linear in the word length, using dynamic programming over prefixes.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is *compatible*: encoding the pair's
text on its own yields the same two tokens. Each prefix of a word therefore has exactly one valid last token. An
Aho-Corasick automaton finds the tokens that are suffixes of the prefix; the valid one is compatible with the last
token of the preceding text. Backtracking through these tokens from the end of the word gives its token IDs.

Edge cases: null or empty text has no IDs and decodes to ''. Texts and words are never truncated. Rows are encoded
independently, so duplicates get identical results and empty input gives empty output. No other columns are read.
"""

import json
import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from types import SimpleNamespace

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, lit
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from haulcast.errors import InputError
from haulcast.llm.texts import (
    as_binary,
    byte_lengths,
    join_parts,
    row_offsets,
    map_texts_in_chunks,
    map_values_in_chunks,
    raw_bytes,
    row_sums,
)
from haulcast.llm.tokenizing import ID_TYPE, Encoder, load_tokenizer

# End-of-word characters are distinct symbols; this code point offset moves them outside the byte alphabet.
_WORD_END_SHIFT = 0x1000


@dataclass(frozen=True)
class PrefixBpe:
    """BPE column functions whose token IDs and decoded text match the ``tokenizers`` library.

    When encoding, only normalization and pre-tokenization are delegated to the tokenizer, since they depend on its
    Unicode tables. Special tokens that appear in the text are mapped to their IDs; none are added automatically.
    """

    encoder: Encoder

    @classmethod
    def load(
        cls, spark: SparkSession, tokenizer_path: str | None = None
    ) -> "PrefixBpe":
        """Load a byte-level BPE tokenizer file. Raise ``InputError`` for unsupported tokenizers."""
        tokenizer = load_tokenizer(tokenizer_path)
        return cls(
            Encoder.of(spark, tokenizer, _build_lookup_tables(tokenizer), _encode_texts)
        )

    def encode(self, text_col: str = "text") -> Column:
        """Encode each text as token IDs. Null or empty text produces no IDs."""
        return map_texts_in_chunks(
            lambda texts: as_binary(*self.encoder.encode(texts)), text_col, "binary"
        )

    def decode(self, ids_col: str = "ids") -> Column:
        """Decode token IDs to text, including special tokens. Unknown IDs are skipped, and null decodes to ''."""

        def decode_batch(values: pa.Array) -> pa.Array:
            return self._decode(
                raw_bytes(values).view(ID_TYPE), byte_lengths(values) // 4
            )

        return map_values_in_chunks(decode_batch, coalesce(ids_col, lit(b"")), "string")

    def round_trip(self, text_col: str = "text") -> Column:
        """Encode and decode each text in one pass, returning a struct of ``ids`` and ``decoded``."""

        def round_trip_batch(texts: pa.Array) -> pa.Array:
            encoded = self.encoder.encode(texts)
            return pa.StructArray.from_arrays(
                [as_binary(*encoded), self._decode(*encoded)], ["ids", "decoded"]
            )

        return map_texts_in_chunks(
            round_trip_batch, text_col, "struct<ids: binary, decoded: string>"
        )

    def _decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        tables = self.encoder.model.value
        in_vocab = ids < len(tables.spellings)
        tokens = tables.spellings.take(ids[in_vocab])
        counts = row_sums(in_vocab, counts)
        if tables.decoder is None:
            return join_parts(tokens, counts, " ")
        tokens_per_row = pa.LargeListArray.from_arrays(
            row_offsets(counts), tokens
        ).to_pylist()
        return pa.array(map(tables.decoder.decode, tokens_per_row), pa.string())


def _build_lookup_tables(tokenizer: Tokenizer) -> SimpleNamespace:
    """Build the tokenizer state that tasks need, using types executors can unpickle without this package."""
    config = json.loads(tokenizer.to_str())
    _require_plain_bpe(config)
    model = config["model"]
    added = {token["content"]: token["id"] for token in config["added_tokens"]}
    vocab = model["vocab"]
    word_suffix = model["end_of_word_suffix"] or ""
    vocab_size = max(tokenizer.get_vocab().values()) + 1
    tables = SimpleNamespace(
        normalizer=tokenizer.normalizer,
        pre_tokenizer=tokenizer.pre_tokenizer,
        decoder=tokenizer.decoder,
        added=added,
        added_pattern=re.compile(
            f"({'|'.join(map(re.escape, sorted(added, key=len, reverse=True))) or '(?!)'})"
        ),
        end_shift=_WORD_END_SHIFT if word_suffix else 0,
        spellings=pa.array(
            tokenizer.id_to_token(token) or "" for token in range(vocab_size)
        ),
        pair_ranks={
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(model["merges"])
        },
        ranks=[-1] * vocab_size,
        parts=[None] * vocab_size,
        automaton=ahocorasick.Automaton(),
    )
    symbols = {vocab[char]: char for char in ByteLevel.alphabet()}
    symbols |= {
        vocab[char + word_suffix]: chr(ord(char) + tables.end_shift)
        for char in ByteLevel.alphabet()
    }
    for rank, (left, right) in enumerate(model["merges"]):
        token, pair = vocab[left + right], (vocab[left], vocab[right])
        # Skip unreachable tokens: if a token's own text does not encode to it, it can never be produced.
        if all(part in symbols for part in pair) and _is_compatible_pair(
            tables, *pair, before=rank
        ):
            symbols[token], tables.ranks[token], tables.parts[token] = (
                symbols[pair[0]] + symbols[pair[1]],
                rank,
                pair,
            )
    for token, token_text in symbols.items():
        tables.automaton.add_word(token_text, (token, len(token_text)))
    tables.automaton.make_automaton()
    return tables


def _require_plain_bpe(config: dict) -> None:
    model = config["model"]
    if model["type"] != "BPE" or "ByteLevel" not in json.dumps(config["pre_tokenizer"]):
        raise InputError("the tokenizer is not a byte-level BPE")
    options = [
        (model, name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    options += [
        (token, name)
        for token in config["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    options += [
        (token, "normalized")
        for token in config["added_tokens"]
        if config["normalizer"]
    ]
    if unsupported := sorted({name for section, name in options if section[name]}):
        raise InputError(f"unsupported tokenizer options: {', '.join(unsupported)}")
    merge_ranks = {
        left + right: rank for rank, (left, right) in enumerate(model["merges"])
    }
    if any(
        merge_ranks.get(part, -1) > rank
        for rank, pair in enumerate(model["merges"])
        for part in pair
    ):
        raise InputError(
            "the tokenizer has a merge that precedes the merge of one of its parts"
        )


def _is_compatible_pair(
    tables: SimpleNamespace, left: int, right: int, before: float = math.inf
) -> bool:
    """Return True if no merge with rank less than ``before`` would cross the boundary between two tokens.

    Undoes the tokens' merges in reverse order. At each step, the two subtokens at the boundary must not have a
    merge that takes priority over the one just undone. Ties go to the leftmost merge.
    """
    ranks, parts = tables.ranks, tables.parts
    while tables.pair_ranks.get((left, right), math.inf) >= before:
        if ranks[left] > ranks[right]:
            before, left = ranks[left], parts[left][1]
        elif ranks[right] >= 0:
            before, right = ranks[right] + 1, parts[right][0]
        else:
            return True
    return False


def _encode_word(
    tables: SimpleNamespace, compatible: Callable[[int, int], bool], word: str
) -> list[int]:
    last_tokens = [None] * len(word)
    for end, match in tables.automaton.iter(
        word[:-1] + chr(ord(word[-1]) + tables.end_shift)
    ):
        if last_tokens[end] is None:
            token, length = match
            if length > end or compatible(last_tokens[end - length][0], token):
                last_tokens[end] = match
    ids, end = [], len(word) - 1
    while end >= 0:
        token, length = last_tokens[end]
        ids.append(token)
        end -= length
    return ids[::-1]


def _encode_texts(tables: SimpleNamespace, texts: list[str]) -> Iterator[list[int]]:
    encode_word = cache(
        partial(_encode_word, tables, cache(partial(_is_compatible_pair, tables)))
    )
    normalize = (
        tables.normalizer.normalize_str if tables.normalizer is not None else str
    )
    for text in texts:
        ids = []
        for part in tables.added_pattern.split(text):
            if part in tables.added:
                ids.append(tables.added[part])
            elif part:
                for word, _ in tables.pre_tokenizer.pre_tokenize_str(normalize(part)):
                    ids += encode_word(word)
        yield ids
