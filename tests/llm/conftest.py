"""Shared vocabulary and tokenizer fixtures for the corpus tests."""

import pytest
from tokenizers import Tokenizer

from tillstream.llm.queries import TRAINING_TOKENIZER
from tillstream.llm.tables import get_tokenizer_path
from tillstream.llm.vocabulary import Vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.from_tokenizer_file(get_tokenizer_path(TRAINING_TOKENIZER))


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that encodes text to token ids with the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(TRAINING_TOKENIZER)))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
