import pytest
from tokenizers import Tokenizer

from skylull.llm.queries import PIECE_MODEL, WORD_TOKENIZER
from skylull.llm.tokenization import get_tokenizer_path


@pytest.fixture(scope="session")
def corpus(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def piece_model() -> str:
    return get_tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return get_tokenizer_path(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def encode(word_tokenizer):
    """Return a reference encoder that gets a full text's token IDs directly from ``tokenizers``."""
    tokenizer = Tokenizer.from_file(word_tokenizer)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
