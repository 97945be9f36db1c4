"""Shared plumbing: state folders, commit markers, stream sources and the foreachBatch loop."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for stream state: the session's ``spark.checkpoint.dir``; when that is
    unset, its ``spark.sql.streaming.checkpointLocation``, and last its warehouse folder, both of
    which a cluster places on shared storage."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.sql.streaming.checkpointLocation", None)
    )
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_stream_state"
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh state folder for a one-off run of ``job`` under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/syncwell/{job}/run-{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def completed_attempts(spark: SparkSession, path: str) -> list[str]:
    """``attempt=<token>`` folders under ``path`` whose write committed (they hold ``_SUCCESS``)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    done = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("attempt=") and fs.exists(
                spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            done.append(f"{path}/{name}")
    return sorted(done)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


# Attempt token of each batch being processed in this process, by (state folder, batch id).
_current: dict[tuple[str, int], str] = {}


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it does not exist."""
    fs, p = _fs(spark, path)
    return [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []


def create_marker(spark: SparkSession, path: str) -> None:
    """An empty file that must not exist yet."""
    fs, p = _fs(spark, path)
    fs.create(p, False).close()


def _markers(spark: SparkSession, state: str) -> list[tuple[int, str]]:
    out = []
    for name in list_names(spark, f"{state}/_commits"):
        batch, _, token = name.partition("-")
        if batch.isdigit() and token:
            out.append((int(batch), token))
    return sorted(out)


def mark_committed(spark: SparkSession, state: str, batch_id: int) -> None:
    """Records that the current attempt of ``batch_id`` wrote all its outputs (a new marker file
    per attempt; nothing is replaced)."""
    create_marker(spark, f"{state}/_commits/{batch_id}-{_current[(state, batch_id)]}")


def committed_batches(spark: SparkSession, state: str) -> list[int]:
    return sorted({b for b, _ in _markers(spark, state)})


def _attempt(spark: SparkSession, state: str, batch_id: int) -> str:
    """The attempt to read for ``batch_id``: the one running in this process, else a committed one
    (all committed attempts of a batch hold the same rows)."""
    if (state, batch_id) in _current:
        return _current[(state, batch_id)]
    tokens = [t for b, t in _markers(spark, state) if b == batch_id]
    if not tokens:
        raise ValueError(f"batch {batch_id} under {state} is not committed")
    return tokens[0]


def last_committed_before(spark: SparkSession, state: str, batch_id: int) -> int | None:
    earlier = [b for b in committed_batches(spark, state) if b < batch_id]
    return earlier[-1] if earlier else None


def batch_path(state: str, name: str, batch_id: int, attempt: str) -> str:
    return f"{state}/{name}/batch={batch_id}/attempt={attempt}"


def write_batch(df: DataFrame, state: str, name: str, batch_id: int) -> None:
    """Writes this attempt's output ``name`` into a folder of its own; a replayed batch writes a
    new attempt instead of replacing an earlier one.

    Zstandard finds long texts that come again anywhere in a page.  Replies to popular lookups repeat the
    same records for every request, so each repeated one takes only a few bytes."""
    df.write.mode("errorifexists").option("compression", "zstd").parquet(
        batch_path(state, name, batch_id, _current[(state, batch_id)]))


def read_snapshot(spark: SparkSession, state: str, name: str, batch_id: int) -> DataFrame:
    return spark.read.parquet(batch_path(state, name, batch_id, _attempt(spark, state, batch_id)))


def read_all_batches(spark: SparkSession, state: str, name: str, schema: str | None = None) -> DataFrame:
    """Union of the committed batches' outputs ``name`` (with a ``batch`` column)."""
    return read_batches(spark, state, name, committed_batches(spark, state), schema)


def read_batches(spark: SparkSession, state: str, name: str, batches: list[int], schema: str | None = None) -> DataFrame:
    """Union of the outputs ``name`` of the given committed batches (with a ``batch`` column)."""
    paths = []
    for b in batches:
        path = batch_path(state, name, b, _attempt(spark, state, b))
        if is_directory(spark, path):
            paths.append(path)
    if not paths:
        if schema is None:
            raise ValueError(f"no committed output {name!r} under {state}")
        return spark.createDataFrame([], schema + ", batch int")
    return spark.read.option("basePath", f"{state}/{name}").parquet(*paths).drop("attempt")


def begin_attempt(state: str, batch_id: int) -> None:
    """Starts a new attempt of ``batch_id`` with a fresh token."""
    _current[(state, batch_id)] = uuid.uuid4().hex


def stream_table(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Streams table ``name`` of ``folder`` as new files arrive.  A table stored as one file is
    picked out of the folder with ``pathGlobFilter``; a table folder is streamed directly."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def run_foreach_batch(stream: DataFrame, state: str, handle: Callable[[DataFrame, int], None],
                      interval: str | None = None) -> None:
    """Runs ``handle(batch_df, batch_id)`` for every micro-batch and marks the batch committed
    after it returns.  With ``interval`` the job keeps running on that trigger; without it, it
    processes what is available and stops.

    The batch is written once and read back, so the source and the stream's own state are not
    computed again for every output that ``handle`` writes."""
    spark = stream.sparkSession

    def process(df: DataFrame, batch_id: int) -> None:
        begin_attempt(state, batch_id)
        write_batch(df, state, "input", batch_id)
        handle(read_snapshot(spark, state, "input", batch_id), batch_id)
        mark_committed(spark, state, batch_id)

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", f"{state}/_checkpoint")
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    q = writer.start()
    if interval is None:
        finish(q)


def finish(query) -> None:
    """Waits for a run-to-completion query and releases it, so the same checkpoint can be
    restarted at once."""
    query.awaitTermination()
    query.stop()
