"""Fixtures for the corpus operators."""

import os
from pathlib import Path

import hypothesis
import pytest
from tokenizers import Tokenizer

from fleetlens.llm.queries import TOKENIZER_NAME

# Disable the Hypothesis timing checks: Spark runs alongside these tests, so example run times are unreliable.
hypothesis.settings.register_profile(
    "beside spark",
    deadline=None,
    suppress_health_check=[hypothesis.HealthCheck.too_slow],
)
hypothesis.settings.load_profile("beside spark")


@pytest.fixture(autouse=True)
def as_on_a_cluster(settings):
    """Disable automatic broadcast joins and split even small tables into several Arrow batches."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
        }
    )


@pytest.fixture
def documents(spark):
    """Return a function that builds a DataFrame of texts with sequential IDs starting at 0."""
    return lambda texts: spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"
    )


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME))


@pytest.fixture(scope="session")
def plain_ids(tokenizer_file):
    """Return a function that computes reference token IDs by calling the tokenizer directly on a full text."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
