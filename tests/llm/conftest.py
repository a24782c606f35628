import pytest
import tiktoken

from tallyhouse.llm.vocabulary import read_vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return read_vocabulary()


@pytest.fixture(scope="session")
def library_encoder(vocabulary):
    """Return a tiktoken encoder with the same vocabulary, as an independent reference."""
    return tiktoken.Encoding(
        "plain",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
