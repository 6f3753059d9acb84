import pytest
from tokenizers import Tokenizer

from lotlens.llm.queries import WORD_VOCABULARY_FILE
from lotlens.llm.tables import vocabulary_path


@pytest.fixture(scope="session")
def word_vocabulary():
    return vocabulary_path(WORD_VOCABULARY_FILE)


@pytest.fixture(scope="session")
def library_ids(word_vocabulary):
    """Reference encoder that returns the token ids of a full text using the tokenizers library directly."""
    tokenizer = Tokenizer.from_file(word_vocabulary)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
