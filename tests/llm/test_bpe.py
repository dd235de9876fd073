import json
import os
import random
from functools import partial
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from haulcast.errors import InputError
from haulcast.llm import bpe
from haulcast.llm.bpe import PrefixBpe
from haulcast.llm.tokenizing import ID_TYPE, load_tokenizer
from haulcast.runtime import create_local_df


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encode_and_decode_match_reference_tokenizer(
    spark, odd_documents, odd_rows, tight_limits, name
):
    reference = load_tokenizer(tokenizer_file(name))
    tokenizer = PrefixBpe.load(spark, tokenizer_file(name))
    rows = odd_documents.select("text", tokenizer.round_trip()).collect()
    assert len(rows) == len(odd_rows)
    for text, (ids, decoded) in rows:
        expected = reference.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(ids, ID_TYPE).tolist() == expected
        assert decoded == reference.decode(expected, skip_special_tokens=False)


def test_byte_level_round_trip_is_lossless(spark, odd_documents, no_documents):
    tokenizer = PrefixBpe.load(spark, tokenizer_file("byte_bpe_50k.json"))
    decoded_df = odd_documents.select("text", tokenizer.encode().alias("ids")).select(
        "text", tokenizer.decode()
    )
    assert all(decoded == (text or "") for text, decoded in decoded_df.collect())
    assert no_documents.select(tokenizer.round_trip()).collect() == []


def test_decode_skips_unknown_ids_and_treats_null_as_empty(spark):
    df = create_local_df(
        spark,
        [(None,), (b"",), (np.array([0, 10**9, 256], ID_TYPE).tobytes(),)],
        "ids binary",
    )
    assert [
        text for (text,) in df.select(PrefixBpe.load(spark).decode()).collect()
    ] == ["", "", "! !</w>"]


def test_encode_matches_reference_for_all_tokens_and_random_concatenations():
    reference = load_tokenizer()
    rng = random.Random(3)
    tokens = sorted(token.removesuffix("</w>") for token in reference.get_vocab())
    words = tokens + ["".join(rng.choices(tokens, k=3)) for _ in range(10_000)]
    expected = [
        encoding.ids
        for encoding in map(partial(reference.encode, add_special_tokens=False), words)
    ]
    assert (
        list(bpe._encode_texts(bpe._build_lookup_tables(reference), words)) == expected
    )


@pytest.mark.parametrize("seed", range(20))
def test_overlapping_merges_match_reference_on_two_letter_alphabet(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 12:
        pair = rng.choice(tokens), rng.choice(tokens)
        if "".join(pair) not in tokens:
            tokens.append("".join(pair))
            merges.append(pair)
    vocabulary = {
        token: i
        for i, token in enumerate(
            sorted({*pre_tokenizers.ByteLevel.alphabet(), *tokens})
        )
    }
    reference = Tokenizer(models.BPE(vocabulary, merges))
    reference.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    words = [
        "".join(letters)
        for length in range(1, 11)
        for letters in product("ab", repeat=length)
    ]
    assert list(bpe._encode_texts(bpe._build_lookup_tables(reference), words)) == [
        reference.encode(word).ids for word in words
    ]


def test_load_rejects_missing_and_unsupported_tokenizers(spark, tmp_path):
    config = json.loads(load_tokenizer().to_str())
    config["model"]["dropout"] = 0.5
    (tmp_path / "dropout.json").write_text(json.dumps(config))
    with pytest.raises(InputError, match="unsupported tokenizer options: dropout"):
        PrefixBpe.load(spark, str(tmp_path / "dropout.json"))
    with pytest.raises(InputError, match="tokenizer not found"):
        PrefixBpe.load(spark, str(tmp_path / "absent.json"))
