"""Join helpers: broadcast only what is measured and small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest side, in bytes, that a job broadcasts after measuring it. A machine
# list or id mapping has some tens of bytes per host, far below this on any cluster.
MAX_BROADCAST_BYTES = 64 << 20


def bounded_broadcast(small: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Cache and measure ``small``; mark it for broadcast only if it is within ``max_bytes``.

    Text counts with its length, any other value with 16 bytes. Beyond the
    bound the frame is returned unmarked and Spark joins it by a shuffle
    (sort-merge), so a bigger-than-expected side never lands whole on every
    executor.
    """
    small = small.cache()
    texts = [F.coalesce(F.octet_length(f"`{f.name}`"), F.lit(0)) for f in small.schema.fields if isinstance(f.dataType, T.StringType)]
    size = small.agg(F.sum(sum(texts, F.lit(16 * len(small.columns))).cast("bigint"))).first()[0] or 0
    return F.broadcast(small) if size <= max_bytes else small
