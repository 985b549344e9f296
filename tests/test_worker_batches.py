"""What Python workers get at once, on rows made up for the test."""

import pyarrow as pa
from gridfall import session


def test_workers_get_batches_of_bounded_size(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    rasters = spark.range(0, 60, 1, 1).selectExpr("array_repeat(cast(id as double), 65536) cells")
    found = [r["size"] for r in rasters.mapInArrow(sizes, "size long").collect()]
    assert sum(found) > 60 * 65536 * 8
    assert max(found) < session.BATCH_BYTES + 2 * 65536 * 8
