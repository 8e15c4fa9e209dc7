import os
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer
from clickrefine.llm.bpe import DEFAULT_TOKENIZER
from tests.llm.corpus import generate_prose


@pytest.fixture
def draw() -> random.Random:
    return random.Random(11)


@pytest.fixture(scope="session")
def long_text() -> str:
    """Return a text that exceeds the batch size."""
    return generate_prose(random.Random(12), 400_000)


@pytest.fixture(scope="session")
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )
