"""Export new input folders as they appear in a watched folder.

Producers write each input as its own folder under the watched folder, and
Spark's writer marks a finished folder with ``_SUCCESS``. A file stream over
the folders' data files triggers a micro-batch whenever new files arrive;
the batch names the folders its files came from (a short list: one row per
folder), and every folder that is finished gets a bulk export. Exports are
idempotent per input and target (completion markers), so a replayed batch or
a restart exports nothing twice. A folder seen before it was finished stays
on a small pending list in the checkpoint folder. Every batch and the start of
every run look at that list again, so a folder is exported once its
``_SUCCESS`` is there, even if no new data file ever arrives.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringload.plans.export import export_bulk
from ringload.sources import fs


def _pending_path(checkpoint: str) -> str:
    return f"{checkpoint}/pending_inputs.json"


def _read_pending(spark: SparkSession, checkpoint: str) -> set[str]:
    path = _pending_path(checkpoint)
    return set(json.loads(fs.read_text(spark, path))) if fs.exists(spark, path) else set()


def _write_pending(spark: SparkSession, checkpoint: str, folders: set[str]) -> None:
    fs.write_text(spark, _pending_path(checkpoint), json.dumps(sorted(folders)), overwrite=True)


def export_new_loads(
    spark: SparkSession,
    watched: str,
    target: str,
    checkpoint: str,
    *,
    schema=None,
    parallel_exports: int = 4,
    **export_kwargs,
) -> None:
    """Run the watcher over everything available now, then stop (resumable).

    Finished folders found in one batch are exported by up to
    ``parallel_exports`` concurrent Spark jobs.
    """
    if schema is None:
        schema = spark.read.parquet(f"{watched}/*").schema
    files = (
        spark.readStream.schema(schema).parquet(f"{watched}/*")
        .select(F.regexp_replace(F.col("_metadata.file_path"), "/[^/]*$", "").alias("folder"))
    )

    def export_finished(seen: set[str]) -> None:
        todo = seen | _read_pending(spark, checkpoint)
        ready = sorted(f for f in todo if fs.exists(spark, f"{f}/_SUCCESS"))
        waiting = todo - set(ready)
        # A table's first load creates its spec; later ones can then run side by side.
        if ready:
            export_bulk(spark, ready[0], target, **export_kwargs)
        with ThreadPoolExecutor(max_workers=parallel_exports) as pool:
            list(pool.map(lambda f: export_bulk(spark, f, target, **export_kwargs), ready[1:]))
        if todo:
            _write_pending(spark, checkpoint, waiting)

    def export_batch(batch: DataFrame, batch_id: int) -> None:
        export_finished({r["folder"] for r in batch.distinct().collect()})

    export_finished(set())
    q = (
        files.writeStream.foreachBatch(export_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
