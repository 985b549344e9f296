"""Small helpers for the tests of the training-data operators."""

import pytest


@pytest.fixture()
def rows(spark):
    """Make a DataFrame of a few rows over several partitions."""

    def make(data, schema, partitions=3):
        return spark.createDataFrame(data, schema).repartition(partitions)

    return make
