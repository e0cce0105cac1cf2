import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tillhouse.session import changed_settings


@pytest.fixture(scope="module")
def spark(spark):
    """Yield the shared SparkSession with fewer shuffle partitions to suit small test tables."""
    with changed_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield spark


@pytest.fixture(scope="session")
def vocabularies() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def tokenizer_file(vocabularies) -> str:
    return str(vocabularies / "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def plain_ids(tokenizer_file):
    """Return a reference encoder that converts a whole text to token IDs in a single call."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
