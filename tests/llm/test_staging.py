"""Salted joins match unsalted joins and distribute hot keys across tasks."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from holdshort.llm.staging import salted_join
from holdshort.session import temporary_defaults

SHUFFLE_JOIN_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.mark.parametrize(
    "how, listed",
    [("inner", "true"), ("left_semi", "key % 2 = 0"), ("left", "key % 2 = 1")],
)
def test_salted_join_distributes_matched_and_unmatched_hot_keys(spark, how, listed):
    skewed_df = spark.range(6_000).selectExpr(
        "if(id < 4000, 0, id) AS key", "id", "'own' AS salt"
    )
    counts = skewed_df.groupBy("key").count()
    lookup_df = counts.filter(listed)
    with temporary_defaults(spark, SHUFFLE_JOIN_CONF):
        joined_df = salted_join(
            skewed_df, lookup_df, ["key"], "count", ["id"], how, counts
        )
        actual = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert Counter(row[:-1] for row in actual) == Counter(
        skewed_df.join(lookup_df, "key", how).collect()
    )
    assert max(Counter(row.task for row in actual if row.key == 0).values()) < 4_000 / 3
