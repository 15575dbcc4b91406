import pytest
import tiktoken
from pyspark.sql import SparkSession

from lakesmelt.llm.byte_bpe import SPLIT_PATTERN, read_ranks
from lakesmelt.llm.queries import BYTE_VOCABULARY, vocabulary_path


@pytest.fixture(scope="session")
def ranks(spark: SparkSession) -> dict[bytes, int]:
    return read_ranks(spark, vocabulary_path(BYTE_VOCABULARY))


@pytest.fixture(scope="session")
def merging_encoder(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "merging", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
