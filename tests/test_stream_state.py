"""Where streaming jobs keep state that grows with the stream."""

from __future__ import annotations

import pytest

from marginbook.streaming import fills
from tests.fixtures import worked_fills

PROVIDER = "spark.sql.streaming.stateStore.providerClass"


@pytest.mark.parametrize("start", ["start_fill_dedup", "start_minute_volume"])
def test_growing_state_lies_on_disk(spark, tmp_folder, start):
    before = spark.conf.get(PROVIDER, None)
    for _ in range(2):  # the second run restarts from the checkpoint, on copies of the same fills
        worked_fills(spark).write.mode("append").parquet(f"{tmp_folder}/landing")
        query = getattr(fills, start)(spark, f"{tmp_folder}/landing", f"{tmp_folder}/out", f"{tmp_folder}/checkpoint", None)
        query.awaitTermination()
        states = query.lastProgress["stateOperators"]
        assert states and all(any("rocksdb" in name for name in state["customMetrics"]) for state in states)
    assert spark.conf.get(PROVIDER, None) == before
