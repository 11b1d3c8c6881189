from collections.abc import Callable

import pytest
from tokenizers import Tokenizer

from panelcast.llm.queries import load_word_vocabulary
from panelcast.llm.tokens import Vocabulary, vocabulary_path


@pytest.fixture(scope="session")
def vocabulary(spark) -> Vocabulary:
    return load_word_vocabulary(spark)


@pytest.fixture(scope="session")
def encode() -> Callable[[str | None], list[int]]:
    """Return a reference encoder that calls the tokenizer directly and appends the end-of-text token id."""
    tokenizer = Tokenizer.from_file(vocabulary_path("word_bpe_49k.json"))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
