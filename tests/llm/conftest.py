import os

import pytest
from tokenizers import Tokenizer

from linewise.llm.vocabulary import DEFAULT_TOKENIZER, Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="session")
def library_ids():
    """A reference encoder that calls ``tokenizers`` directly, treating null as empty text."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
