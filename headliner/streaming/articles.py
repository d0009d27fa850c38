"""Ingest JSON Lines article dumps as they land, storing each record once.

A file-source stream picks up new dump files and parses them with the declared schema. The ids stored
so far are the stream's state, kept without a time limit: a record that comes again is left out however
late it comes, and a batch only touches the state of the ids in it. The state is spread over as many
partitions as ``spark.sql.shuffle.partitions`` says when a checkpoint is first used; the RocksDB
store of :func:`headliner.session.build_session` keeps it on disk rather than in memory.

Each micro-batch replaces its own ``batch_id=<n>`` folder, so one that is replayed after a failure
leaves no trace of its first attempt. Lines that do not parse go to a quarantine with their file;
equal ones of one file are kept once.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from headliner.sources.articles import parsed_lines
from headliner.sources.tables import ARTICLE_COLUMNS, ARTICLES_SCHEMA

KEY = "article_id"


def started(writer: DataStreamWriter, checkpoint: str, available_now: bool = True,
            processing_time: str | None = None) -> StreamingQuery:
    """Start a stream that takes everything present and stops, or one that keeps running."""
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _write_batch(output: str, quarantine: str):
    def write(lines: DataFrame, batch_id: int) -> None:
        lines.persist(StorageLevel.DISK_ONLY)
        try:
            lines.where("_place IS NULL").select(*ARTICLE_COLUMNS).write.mode("overwrite") \
                .parquet(f"{output}/batch_id={batch_id}")
            lines.where("_place IS NOT NULL").select("file", "line").write.mode("overwrite") \
                .parquet(f"{quarantine}/batch_id={batch_id}")
        finally:
            lines.unpersist()
    return write


def start_article_ingest(spark: SparkSession, source: str, output: str, quarantine: str,
                         checkpoint: str, available_now: bool = True,
                         max_files_per_trigger: int = 1000,
                         processing_time: str | None = None) -> StreamingQuery:
    """Start a stream from the dump folder ``source`` into ``output`` and ``quarantine``.

    ``checkpoint`` (a folder every executor and the driver can reach) records which files were
    taken and which ids are stored. With ``available_now`` the stream takes every file
    present, in bounded batches, then stops; otherwise it keeps running with
    ``processing_time`` triggers. Records without an id count as one record.
    """
    lines = (spark.readStream.format("text").option("maxFilesPerTrigger", max_files_per_trigger)
             .load(source)
             .select(F.col("_metadata.file_path").alias("_path"),
                     F.col("_metadata.file_name").alias("file"), F.col("value").alias("line")))
    parsed, bad = parsed_lines(lines)
    # A broken line has no id, so its file and text tell it apart.
    rows = parsed.select(
        *[F.when(~bad, F.col(f"_rec.{c}")).alias(c) for c in ARTICLE_COLUMNS], "file",
        F.when(bad, F.col("line")).alias("line"),
        F.when(bad, F.sha2(F.concat_ws("\n", "_path", "line"), 256)).alias("_place"))
    once = rows.dropDuplicates([KEY, "_place"])
    return started(once.writeStream.foreachBatch(_write_batch(output, quarantine)), checkpoint,
                   available_now, processing_time)


def read_ingested(spark: SparkSession, output: str) -> DataFrame:
    """Every record ingested so far; each article id is stored once."""
    return spark.read.schema(ARTICLES_SCHEMA).parquet(output).select(*ARTICLE_COLUMNS)
