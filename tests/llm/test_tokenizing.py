import pyarrow as pa
import pytest

from haulcast.llm.bpe import PrefixBpe
from haulcast.llm.tokenizing import _MARKER, library_encoder
from tests.llm.made_up import EDGE_CASE_TEXTS, make_corpus


@pytest.mark.parametrize(
    "load", [library_encoder, lambda spark: PrefixBpe.load(spark).encoder]
)
@pytest.mark.parametrize("ending", ["", f" {_MARKER} a{_MARKER} {_MARKER}b"])
def test_encoder_matches_full_text_tokenization_with_cold_and_warm_cache(
    spark, ids_of, load, ending
):
    texts = [
        text + ending
        for text in (*EDGE_CASE_TEXTS[1:], *(row["text"] for row in make_corpus(20)))
    ]
    encoder = load(spark)
    expected = [ids_of(text) for text in texts]
    for _ in ("new", "remembered"):
        ids, counts = encoder.encode(pa.array(texts))
        assert counts.tolist() == list(map(len, expected))
        assert ids.tolist() == [token for tokens in expected for token in tokens]
