import pytest
from tokenizers import Tokenizer

from quarterbook.llm.tables import default_tokenizer_path

pytest.register_assert_rewrite("tests.llm.support")


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_path())
