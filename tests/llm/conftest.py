import pytest


@pytest.fixture(scope="module")
def spark(spark):
    """Use two shuffle partitions, which is enough for these small inputs and starts much faster."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session
