"""Input directory and table fixtures for the corpus operator tests."""

import pytest

from tests.llm.corpus import (
    edge_case_benchmark,
    edge_case_documents,
    physical_plan,
    write_table,
)


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    write_table(folder, "documents", edge_case_documents())
    write_table(folder, "benchmark", edge_case_benchmark())
    write_table(folder, "labels", [])
    return str(folder)


@pytest.fixture
def odd(spark, odd_folder, no_broadcasts):
    """Return the edge-case documents, with settings that force the large-corpus code paths."""
    return spark.read.parquet(f"{odd_folder}/documents.parquet")


@pytest.fixture
def table(spark, tmp_path_factory):
    """Return a factory that builds a Parquet-backed DataFrame from rows."""

    def create_df(rows, name="documents", schema=None):
        return spark.read.parquet(
            write_table(tmp_path_factory.mktemp(name), name, rows, schema)
        )

    return create_df


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Return a list that captures the physical plan of every DataFrame written."""
    df_class, plans = type(spark.range(0)), []
    original_write = df_class.write.fget

    def capture_plan(df):
        plans.append(physical_plan(df))
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(capture_plan))
    return plans
