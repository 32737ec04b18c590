import pytest


@pytest.fixture(autouse=True)
def few_partitions_and_no_automatic_broadcast(configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
