"""Streaming rules that judge an event once no more rows can change the result.

Rows of the micro-batches are kept for as long as a result may need them. A result is written when
the stream has passed its time by a delay. The rule itself is the operator that a replay uses, run
over the recent rows only, so a busy host or address is spread over many tasks here too.

Beside Spark's own progress, the checkpoint folder holds the rows that each micro-batch brought
(``recent-rows``) and, for each epoch, the greatest time read so far and the list of files still
needed (``recent-list``). A retried epoch starts from the list of the one before, so it finds the
same results. Files that the newest list does not name are no longer read; none are deleted here.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from seclog.functions.timecols import duration_us, micros

PART = T.StructType([T.StructField("path", T.StringType()), T.StructField("newest", T.LongType())])
PROGRESS = T.StructType([T.StructField("latest", T.LongType()), T.StructField("parts", T.ArrayType(PART))])


def start_judging(stream: DataFrame, relevant: Callable[[DataFrame], DataFrame], judge: Callable[[DataFrame], DataFrame],
                  write: Callable[[DataFrame, int], None], checkpoint: str, delay: str, reach: str, trigger: dict) -> StreamingQuery:
    """Start a rule over ``stream``, whose ``ts`` says how far time has come.

    ``relevant`` picks the rows that the rule works on and ``judge`` makes results from them, both
    with a ``ts``. A result is final, and goes to ``write`` with its epoch, once a row with a
    greater ``ts`` than the result's plus ``delay`` has been read. It may depend on rows from ``reach`` before
    its ``ts`` onwards. A result that is final before its row arrives is not written.
    """
    wait = duration_us(delay)
    back = wait + duration_us(reach)

    def batch(df: DataFrame, epoch: int) -> None:
        spark = df.sparkSession
        before, parts = spark.read.schema(PROGRESS).parquet(f"{checkpoint}/recent-list/{epoch - 1}").first() if epoch else (None, [])
        seen, path = Observation(), f"{checkpoint}/recent-rows/{uuid.uuid4().hex}"
        rows = relevant(df.observe(seen, F.max(micros("ts")).alias("newest")))
        rows.write.parquet(path)
        newest = seen.get["newest"]
        latest = max((t for t in (before, newest) if t is not None), default=None)
        parts = [*parts, (path, newest)]
        recent = spark.read.schema(rows.schema).parquet(*(path for path, _ in parts))
        final_after = micros("ts") + F.lit(wait)
        if before is None:
            results = judge(recent)
        else:
            results = judge(recent.filter(F.col("ts") >= F.timestamp_micros(F.lit(before - back)))).filter(final_after >= before)
        write(results.filter(final_after < F.lit(latest).cast("long")), epoch)
        needed = [tuple(part) for part in parts if part[1] is not None and part[1] + back >= latest]
        spark.createDataFrame([(latest, needed)], PROGRESS).coalesce(1).write.mode("append").parquet(f"{checkpoint}/recent-list/{epoch}")

    return stream.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint).trigger(**trigger).start()
