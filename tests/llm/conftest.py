import pytest
from tokenizers import Tokenizer

from couchvote.llm.tokens import BroadcastTokenizer, default_tokenizer_path


@pytest.fixture(scope="session")
def tokenizer(spark) -> BroadcastTokenizer:
    return BroadcastTokenizer(spark)


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that encodes text to token IDs directly with the tokenizers library."""
    reference_tokenizer = Tokenizer.from_file(default_tokenizer_path())
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
