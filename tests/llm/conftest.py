from collections.abc import Iterator

import pytest

from txrisk.llm.blocks import BLOCK_BYTES
from txrisk.llm.jaccard_join import POSTINGS_PER_TASK
from txrisk.llm.tallies import SHARD_ENTRIES
from txrisk.session import configured
from txrisk.settings import MAX_BROADCAST_ROWS, MIN_SLICE_ROWS


@pytest.fixture
def as_if_huge(spark) -> Iterator[None]:
    """Lower all size limits so a small corpus exercises the code paths for data too large for one task or broadcast."""
    size_limits = {
        BLOCK_BYTES.key: 2_000,
        SHARD_ENTRIES.key: 150,
        POSTINGS_PER_TASK.key: 5,
        MAX_BROADCAST_ROWS.key: 1,
        MIN_SLICE_ROWS.key: 8,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
    }
    with configured(spark, size_limits):
        yield
