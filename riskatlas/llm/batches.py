"""How many texts Python receives at once."""

from __future__ import annotations

from pyspark.sql import DataFrame

MAX_TEXTS = 1_000
SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs`` itself, after lowering the session's batch size to MAX_TEXTS
    rows if it is larger: by default a batch of long texts can outgrow a worker."""
    conf = docs.sparkSession.conf
    if not 0 < int(conf.get(SETTING)) <= MAX_TEXTS:
        conf.set(SETTING, str(MAX_TEXTS))
    return docs
