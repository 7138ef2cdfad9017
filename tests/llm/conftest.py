import pytest
from tokenizers import Tokenizer

from mentionlake.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from mentionlake.llm.tokens import read_tokenizer
from tests.compare import read_rows


@pytest.fixture(scope="session")
def samples(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample_texts(samples) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in read_rows(samples, "documents")}


@pytest.fixture(scope="session")
def word_tokenizer() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer(WORD_TOKENIZER))


@pytest.fixture(scope="session")
def byte_tokenizer() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer(BYTE_TOKENIZER))
