"""The bitmap of numbers: complete, and built without a Python object for each of its words."""

import tracemalloc

import numpy as np

from talentgrid.llm.membership import may_be_member, member_bits


def test_bits_take_little_memory(spark):
    name = "spark.sql.execution.arrow.pyspark.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    tracemalloc.start()
    try:
        bits = member_bits(spark.range(0, 64 * 100_000, 64))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
        spark.conf.set(name, before)
    assert peak < 10_000_000
    assert may_be_member(bits, np.arange(0, 64 * 100_000, 64, dtype=np.uint64)).all()
    assert not may_be_member(bits, np.arange(1, 64 * 100_000, 64, dtype=np.uint64)).any()
