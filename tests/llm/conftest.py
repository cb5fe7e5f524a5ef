import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from shoptrail.llm.tokenizing import DEFAULT_TOKENIZER, SharedTokenizer
from tests.support import overridden


@pytest.fixture(scope="session")
def tokenizer(spark):
    return SharedTokenizer(spark)


@pytest.fixture(scope="session")
def encode():
    """Return a reference encoder that converts a full text to token IDs using `tokenizers` directly."""
    reference_tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small shuffles still run as multiple tasks."""
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield
