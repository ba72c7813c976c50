import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from recoup.llm.queries import TOKENIZER_FILE


@pytest.fixture(scope="session")
def larger_dir() -> str:
    """Return the path to a corpus of 10,000 documents and 2,500 pages."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def encode(tokenizer_dir):
    """Return a reference encoder that maps a full text to token IDs using ``tokenizers``."""
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / TOKENIZER_FILE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
