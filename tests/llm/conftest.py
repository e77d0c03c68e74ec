"""Fixtures for the corpus operator tests."""

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from peerlift.llm import queries
from peerlift.session import changed_settings
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df


@pytest.fixture
def odd_documents(spark: SparkSession) -> DataFrame:
    return make_documents_df(spark, EDGE_CASE_ROWS)


@pytest.fixture
def no_documents(spark: SparkSession) -> DataFrame:
    return make_documents_df(spark, [])


@pytest.fixture(scope="session")
def folder(data_root: str) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def texts(spark: SparkSession, folder: str) -> list[tuple]:
    """Return the ID and text of each document in `folder`."""
    return (
        queries.read_table(spark, folder, "documents")
        .select("doc_id", "text")
        .collect()
    )


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(queries.tokenizer_path())


@pytest.fixture
def tiny_batches(spark: SparkSession) -> Iterator[None]:
    """Use a small Arrow batch size so that groups and documents span multiple batches."""
    with changed_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
    ):
        yield
