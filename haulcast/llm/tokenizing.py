"""Tokenization within Spark tasks, with a cache to avoid re-encoding words.

In a DataFrame, a text's ``ids`` are stored as a single binary value of little-endian unsigned 32-bit integers.
Read them with ``numpy.frombuffer(ids, ID_TYPE)``.
"""

import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, chain
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from haulcast.errors import InputError

ID_TYPE = "<u4"
DEFAULT_TOKENIZER = "word_bpe_49k.json"
MEMO_BYTES = 40 << 20
# Word delimiter: a control character that rarely occurs in text.
_MARKER = "\x10"
_WORDS_PER_CHUNK = 32

EncodeTexts = Callable[[Any, list[str]], Iterable[list[int]]]


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a tokenizer from JSON (by default under ``$TOKENIZER_DIR``) with truncation and padding disabled."""
    path = path or os.path.join(
        os.environ.get("TOKENIZER_DIR", "$TOKENIZER_DIR"), DEFAULT_TOKENIZER
    )
    if not os.path.isfile(path):
        raise InputError(f"tokenizer not found: {path}")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@dataclass(frozen=True)
class Encoder:
    """A broadcast tokenizer model and its encoding function.

    If the tokenizer ignores whitespace, texts can be encoded word by word. In that case only distinct words are
    encoded, and each worker process caches the first ``MEMO_BYTES`` of results. Otherwise texts are encoded whole.
    """

    model: Broadcast
    encode_texts: EncodeTexts
    memo: Broadcast | None
    largest_id: int

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        tokenizer: Tokenizer,
        model: Any,
        encode_texts: EncodeTexts,
    ) -> "Encoder":
        # Each worker process deserializes a broadcast once, so this list persists across its tasks.
        cache = (
            spark.sparkContext.broadcast([]) if _ignores_whitespace(tokenizer) else None
        )
        return cls(
            spark.sparkContext.broadcast(model),
            encode_texts,
            cache,
            max(tokenizer.get_vocab().values()),
        )

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text token counts, appending ``end_id`` to each text if given."""
        if self.memo is None:
            id_lists = self._encode_each(texts)
            ends = id_lists.offsets.to_numpy()[1:]
        else:
            words = pc.ascii_split_whitespace(texts)
            dict_encoded = words.flatten().dictionary_encode()
            id_lists = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
            ends = id_lists.offsets.to_numpy()[words.offsets.to_numpy()[1:]]
        ids = id_lists.flatten().to_numpy().astype(ID_TYPE, copy=False)
        counts = np.diff(ends, prepend=0)
        return (
            (ids, counts)
            if end_id is None
            else (np.insert(ids, ends, end_id), counts + 1)
        )

    def narrowest_type(self, end_id: int) -> str:
        """Return the smallest unsigned dtype (16 or 32 bits) that fits every token id, for compact storage."""
        return "<u2" if max(self.largest_id, end_id) < 1 << 16 else ID_TYPE

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(
            self.encode_texts(self.model.value, texts.to_numpy(False).tolist()),
            pa.list_(pa.uint32()),
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids, batching words into marker-delimited texts to amortize per-text overhead.

        Falls back to encoding words individually if the marker token does not identify word boundaries unambiguously.
        """
        texts = [
            f" {_MARKER} ".join([*chunk, ""])
            for chunk in batched(words.to_numpy(False), _WORDS_PER_CHUNK)
        ]
        encoded = iter(self.encode_texts(self.model.value, [_MARKER, *texts]))
        marker_ids = next(encoded)
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        ends = np.flatnonzero(np.isin(ids, marker_ids))
        if len(marker_ids) != 1 or len(ends) != len(words):
            return self._encode_each(words)
        return pa.ListArray.from_arrays(
            np.append(0, ends - np.arange(len(ends))), np.delete(ids, ends)
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Return token ids for distinct words, encoding only the cache misses."""
        cache = self.memo.value
        schema = pa.schema({"word": words.type, "ids": pa.list_(pa.uint32())})
        cached = pa.Table.from_batches(cache, schema)
        input_indices = pc.index_in(cached["word"], words)
        hits = input_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        new_entries = pa.record_batch(
            [words.take(misses), self._encode_words(words.take(misses))], schema=schema
        )
        if len(new_entries) and cached.nbytes + new_entries.nbytes <= MEMO_BYTES:
            cache.append(new_entries)
        id_lists = pa.concat_arrays(
            [*cached["ids"].filter(input_indices.is_valid()).chunks, new_entries["ids"]]
        )
        return id_lists.take(np.argsort(np.concatenate([hits, misses])))


def library_encoder(spark: SparkSession, tokenizer_path: str | None = None) -> Encoder:
    """Create an encoder backed by the ``tokenizers`` library. No special tokens are added."""
    tokenizer = load_tokenizer(tokenizer_path)
    return Encoder.of(spark, tokenizer, tokenizer, _encode_with_tokenizer)


def _encode_with_tokenizer(
    tokenizer: Tokenizer, texts: list[str]
) -> Iterator[list[int]]:
    os.environ.setdefault(
        "TOKENIZERS_PARALLELISM", "false"
    )  # Spark already runs one task per core.
    for batch in batched(texts, 2048):
        yield from (
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                list(batch), add_special_tokens=False
            )
        )


def _ignores_whitespace(tokenizer: Tokenizer) -> bool:
    sample = "  It's 12 3\to'clock ,\n\n. in\r\nthe\x0b café\x0c! ? "
    text_ids, *word_ids = (
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in [sample, *sample.split()]
    )
    return text_ids == [token for ids in word_ids for token in ids]
