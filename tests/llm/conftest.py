import pytest

from haulcast.llm import blocks, texts, tokenizing
from tests.llm import made_up
from tests.support import as_if_huge


@pytest.fixture(scope="session")
def odd_rows():
    return made_up.make_edge_case_corpus()


@pytest.fixture(scope="session")
def odd_documents(spark, odd_rows):
    return made_up.create_corpus_df(spark, odd_rows)


@pytest.fixture(scope="session")
def no_documents(spark):
    return made_up.create_corpus_df(spark, [])


@pytest.fixture(scope="session")
def ids_of():
    """Return a function that encodes a full text into reference token IDs using the ``tokenizers`` library."""
    tokenizer = tokenizing.load_tokenizer()
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def encoder(spark):
    return tokenizing.library_encoder(spark)


@pytest.fixture
def tight_limits(spark, monkeypatch):
    """Lower the limits so that 100 rows span many chunks, share tasks, fill the word cache and use shuffle joins."""
    monkeypatch.setattr(blocks, "MAX_TASKS", 1)
    monkeypatch.setattr(texts, "PIECE_BYTES", 8000)
    monkeypatch.setattr(tokenizing, "MEMO_BYTES", 20_000)
    with as_if_huge(spark):
        yield
