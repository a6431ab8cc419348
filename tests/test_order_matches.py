"""Events and orders that stream in by any order of arrival give the rows of one batch."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventide.plans.common import Job
from eventide.plans.reference_sql import ORDER_MATCHES
from eventide.schemas import PRODUCTS
from eventide.streaming.matches import arrivals, current_matches, run_order_matches

from .compare import assert_same


@pytest.mark.parametrize("seed", [1, 2])
def test_any_arrival_gives_the_same_rows(spark, odd, seed):
    job = Job(spark, odd, "test_order_matches")
    rows = arrivals(job.table("user_events"), {p: job.table(f"{p}_order") for p in PRODUCTS})
    dealt = rows.withColumn("turn", F.floor(F.rand(seed) * 4)).persist()
    landing = job.path("landing")
    stream = lambda: spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", "2").parquet(landing)
    earlier = Counter()
    for turn in range(4):
        dealt.where(F.col("turn") == turn).drop("turn").repartition(3).write.mode("append").parquet(landing)
        run_order_matches(spark, stream(), job.out)
        so_far = Counter(map(tuple, current_matches(spark, job.out).collect()))
        assert so_far != earlier
        earlier = so_far
    run_order_matches(spark, stream(), job.out)
    assert assert_same(current_matches(spark, job.out), odd, ORDER_MATCHES) > 0
    dealt.unpersist()
