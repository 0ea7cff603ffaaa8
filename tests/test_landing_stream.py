"""The landing record delivered by a stream, row for row."""

from __future__ import annotations

import pytest
from sensorflow.streaming import storage


def test_a_new_checkpoint_cannot_take_over_a_table(spark, scratch_dir):
    table = f"{scratch_dir}/rows"
    storage.claim(spark, f"{scratch_dir}/first", table)
    storage.publish_part(spark, spark.range(3), table, 0)
    storage.claim(spark, f"{scratch_dir}/first", table)
    with pytest.raises(ValueError, match="another checkpoint"):
        storage.claim(spark, f"{scratch_dir}/second", table)
