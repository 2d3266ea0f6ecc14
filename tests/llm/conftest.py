"""Fixtures for the corpus operator tests."""

import os

import pytest
from tokenizers import Tokenizer

from closeout.llm.vocabulary import Vocabulary
from tests.support import large_scale_joins


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary()


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    """Load the same vocabulary with Hugging Face ``tokenizers`` as a reference implementation."""
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    reference_tokenizer.encode_special_tokens, reference_tokenizer.post_processor = (
        True,
        None,
    )
    return reference_tokenizer


@pytest.fixture
def no_broadcasts(spark):
    """Force the join plans used for large tables, including salting of hot keys."""
    with large_scale_joins(spark):
        yield
