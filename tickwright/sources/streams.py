"""Streaming sources and sinks.

Offline, a table landed as Parquet files stands in for a topic: the file
source reads new files in arrival order and records them in the checkpoint.
With a broker, ``kafka_records`` reads the same columns (``topic, partition,
offset, timestamp, key, value``) from Kafka and ``publish_kafka`` writes.

``BatchStore`` is the sink of ``foreachBatch`` jobs: it publishes all that a
micro-batch writes at once, and skips a batch that it already holds.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

Output = DataFrame | Callable[[Callable[[str], DataFrame]], DataFrame]


def file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                schema: str | None = None) -> DataFrame:
    """A Parquet table (a file or a folder of files) read as a stream.

    The schema is the declared one, or else taken once from the table's footers.
    """
    schema = schema or spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if path.endswith(".parquet") and not _is_dir(spark, path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    fs, jvm = file_system(spark, path)
    p = jvm.org.apache.hadoop.fs.Path(path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def kafka_records(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "latest") -> DataFrame:
    """The tick topic from Kafka with the columns of ``topic_records``."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
    return raw.select("topic", "partition", "offset", F.col("timestamp").alias("record_ts"), "key", "value")


def publish_kafka(batch: DataFrame, servers: str, topic: str) -> None:
    """Write ``key``/``value`` rows to Kafka with all replicas acknowledging."""
    (batch.select("key", "value").write.format("kafka").option("kafka.bootstrap.servers", servers)
     .option("kafka.acks", "all").option("topic", topic).save())


class BatchStore:
    """The outputs of a streaming job, one folder per micro-batch.

    A batch writes each of its outputs to a hidden folder, which is renamed to
    ``batch=<id>`` when all are complete.  Readers thus see the whole batch or
    nothing of it, and a batch that Spark repeats after a failure is skipped if
    it was published before.  Each batch also stores its own metrics.  The file
    system must rename folders atomically, as HDFS and local disks do.
    """

    METRICS = "batch_id bigint, input_rows bigint, rows_written bigint, rejects bigint, duration_ms bigint"

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def batches(self, spark: SparkSession) -> list[int]:
        """Ids of the published batches, in order."""
        fs, jvm = file_system(spark, self.path)
        found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{self.path}/batch=*")) or []
        return sorted(int(status.getPath().getName().removeprefix("batch=")) for status in found)

    def publish(self, batch: DataFrame, batch_id: int, outputs: Callable[[DataFrame], dict[str, Output]],
                partition_by: dict[str, str] | None = None, updates: bool = False) -> None:
        """Store what ``outputs`` makes of the batch, unless an earlier attempt did.

        An output is a DataFrame, or a function that makes one from the outputs before it, which
        it reads by name as they are stored; so none is computed twice.  ``updates`` says that the batch
        holds changed results of a streaming aggregation: their number isn't that of the rows
        read, so ``input_rows`` stay null.
        """
        def write(staged: str) -> tuple[int | None, dict[str, int]]:
            spark, seen, rows = batch.sparkSession, Observation(), {}

            def stored(name: str) -> DataFrame:
                return spark.read.parquet(f"{staged}/output={name}")

            for name, output in outputs(batch if updates else batch.observe(seen, F.count("*").alias("input_rows"))).items():
                writer = (output if isinstance(output, DataFrame) else output(stored)).write
                if name in (partition_by or {}):
                    writer = writer.partitionBy(partition_by[name])
                writer.parquet(f"{staged}/output={name}")
                rows[name] = stored(name).count()  # from the files' footers
            return None if updates else seen.get["input_rows"], rows

        self._publish(batch.sparkSession, batch_id, write)

    def publish_rows(self, rows: DataFrame, batch_id: int, columns: dict[str, list[str]],
                     deliver: Callable[[Callable[[str], DataFrame]], None] | None = None) -> None:
        """Store each row in the output that its column ``output`` names, unless an earlier attempt did.

        All outputs are written in one pass, which also counts the rows.  ``columns`` lists the columns of each
        output; where outputs differ, the columns of the others are null.  Rows that name no output
        are only counted.  ``deliver`` may send the stored outputs, read by name, elsewhere before
        the batch is published; a failure repeats that.
        """
        def write(staged: str) -> tuple[int, dict[str, int]]:
            spark, seen = rows.sparkSession, Observation()
            counts = [F.count_if(F.col("output") == name).alias(name) for name in columns]
            owners = {c: [name for name in columns if c in columns[name]] for name in columns for c in columns[name]}
            split = rows.observe(seen, F.count("*").alias("input_rows"), *counts).where(F.col("output").isNotNull()).select(
                "output", *(F.when(F.col("output").isin(names), F.col(c)).alias(c) for c, names in owners.items()))
            split.write.partitionBy("output").parquet(staged)
            found = {name: seen.get[name] for name in columns}
            for name in columns:
                if not found[name]:  # a folder that readers find
                    spark.createDataFrame([], split.drop("output").schema).write.parquet(f"{staged}/output={name}")
            if deliver:
                deliver(lambda name: spark.read.parquet(f"{staged}/output={name}"))
            return seen.get["input_rows"], found

        self._publish(rows.sparkSession, batch_id, write)

    def _publish(self, spark: SparkSession, batch_id: int, write: Callable[[str], tuple[int | None, dict[str, int]]]) -> None:
        """Let ``write`` fill a hidden folder, add the metrics of the rows it counted, and rename the folder."""
        fs, jvm = file_system(spark, self.path)
        target = jvm.org.apache.hadoop.fs.Path(f"{self.path}/batch={int(batch_id)}")
        if fs.exists(target):
            return
        began, staged = time.monotonic(), f"{self.path}/_staged-{uuid.uuid4().hex}"
        input_rows, rows = write(staged)
        written = sum(n for name, n in rows.items() if name != "rejects")
        metrics = (int(batch_id), input_rows, written, rows.get("rejects", 0), int((time.monotonic() - began) * 1000))
        spark.createDataFrame([metrics], self.METRICS).coalesce(1).write.parquet(f"{staged}/output=metrics")
        if not fs.rename(jvm.org.apache.hadoop.fs.Path(staged), target):
            raise OSError(f"could not publish {target}")

    def read(self, spark: SparkSession, output: str, batch_id: int | None = None) -> DataFrame | None:
        """One output over all batches, or of one batch; None before the first."""
        if batch_id is not None:
            return spark.read.parquet(f"{self.path}/batch={batch_id}/output={output}")
        if not self.batches(spark):
            return None
        return spark.read.option("basePath", self.path).parquet(f"{self.path}/batch=*/output={output}").drop("output")


def file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jvm.org.apache.hadoop.fs.Path(path).getFileSystem(conf), jvm
