"""The filter that goes to every task in place of a table of names."""

import numpy as np
from pyspark.sql import functions as F

from topomend.llm.name_filter import filter_of, may_be_in


def test_no_name_is_lost_and_few_others_pass(spark):
    names = spark.range(200_000).select(F.xxhash64("id").alias("name"))
    wanted = names.limit(40_000).localCheckpoint()
    there = np.array([r.name for r in wanted.collect()])
    others = np.random.default_rng(3).integers(-1 << 63, 1 << 63, 100_000)
    may_be_named = filter_of(wanted)
    assert may_be_named(there).all() and may_be_named(others).mean() < 0.1
    assert not filter_of(wanted.limit(0))(others).any()
    assert 40_000 <= names.filter(may_be_in(wanted)(F.col("name"))).count() < 60_000
