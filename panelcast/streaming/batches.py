"""Exactly-once publishing of one release per micro-batch."""

from collections.abc import Callable
from contextlib import ExitStack
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from panelcast.sources.releases import DraftRelease
from panelcast.sources.scratch import scratch_scope

# State grows with the input, so store it on disk instead of in executor memory. Session settings take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_start_lock = Lock()


def publish_batches(
    stream: DataFrame,
    out_dir: str,
    write_batch: Callable[[DraftRelease, DataFrame], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` on each micro-batch to update the tables in ``out_dir``.

    With a trigger ``interval`` such as ``"5 minutes"`` the query runs indefinitely; otherwise it processes the
    available data and stops. The batch id is committed atomically with the tables, so a batch that is replayed after
    a restart is skipped.
    """
    spark, last_seen_release = stream.sparkSession, 0

    @scratch_scope()
    def write_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal last_seen_release
        draft = DraftRelease(
            spark, out_dir, carry_over=True, at_least=last_seen_release
        )
        last_seen_release = draft.number - 1
        last_batch_id = draft.notes.get("batch", -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"the checkpoint in {out_dir} is older than the tables published there"
            )
        if batch_id == last_batch_id:
            # A stateful query only commits its state when its output is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        write_batch(draft, batch_df)
        draft.notes["batch"] = batch_id
        draft.commit()

    writer = stream.writeStream.foreachBatch(write_idempotently).outputMode(output_mode)
    triggered_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    # A query copies the session config when it starts, so the settings can be restored immediately afterwards.
    with _start_lock, ExitStack() as cleanup:
        for key, value in STATE_SETTINGS.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
                cleanup.callback(spark.conf.unset, key)
        return triggered_writer.start(
            checkpointLocation=f"{out_dir.rstrip('/')}/checkpoint"
        )
