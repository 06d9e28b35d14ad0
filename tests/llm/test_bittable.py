"""The bit table knows all its hashes and few others."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from voltsurvey.llm.bittable import bit_table


@pytest.mark.parametrize("n", [0, 1, 3_000_000])
def test_strangers(spark, n):
    hashes = spark.range(n).select(F.xxhash64("id").alias("hash"))
    table = bit_table(hashes)
    own = np.array([r.hash for r in hashes.limit(1000).collect()], np.int64).view(np.uint64)
    assert table.holds(own).all()
    assert table.holds(np.random.default_rng(1).integers(0, 2**64, 100_000, np.uint64)).mean() < 0.02
