import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from (id, text) rows, with columns whose names operators might use themselves."""

    def build(rows):
        rows = [(i, t, "src0", "x", 1, 2.0) for i, t in rows]
        return spark.createDataFrame(
            rows, "doc_id long, text string, source string, id string, node int, size double"
        ).repartition(3)

    return build
