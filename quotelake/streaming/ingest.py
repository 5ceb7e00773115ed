"""Continuous ingest of landing files into bronze.

Landing files arrive in a folder as Parquet files of text lines
``(file_name, line_no, line)``, each landing file whole inside one arriving
file. Every micro-batch is parsed exactly as the batch load parses and written
to ``bronze/batch_id=<n>``; a re-run of a batch after a failure rewrites the
same folder, and the checkpoint records which arriving files were processed,
so a restart neither loses nor repeats a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quotelake import schemas
from quotelake.plans.layers import read_started, write_table
from quotelake.sources import landing

LINES_SCHEMA = "file_name string, line_no int, line string"


def start_bronze_ingest(spark: SparkSession, landing_dir: str, manifest: DataFrame, bronze_path: str,
                        checkpoint: str, files_per_trigger: int = 1,
                        available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it stops once every arrived file is done."""
    files = landing.listed_files(manifest)
    source = (spark.readStream.schema(LINES_SCHEMA)
              .option("maxFilesPerTrigger", files_per_trigger)
              .parquet(landing_dir))

    def load(batch: DataFrame, batch_id: int) -> None:
        write_table(landing.parse_landing(batch, manifest, files), f"{bronze_path}/batch_id={batch_id}")

    writer = source.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_bronze(spark: SparkSession, bronze_path: str) -> DataFrame:
    """The ingested bronze rows (all batches)."""
    return read_started(spark, bronze_path, schemas.names(schemas.BRONZE))
