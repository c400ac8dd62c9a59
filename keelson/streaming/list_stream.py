"""Continuous list unpacking: pages are turned into items as they land.

Pages land as Parquet files in a landing folder (any number of files, in
any order, a page possibly more than once).  A Structured Streaming query
reads them as a file stream, keeps each fetch of a page once with a
stateful de-duplication, unpacks the items with the same expressions as the
batch job, and appends them to a Parquet sink.  The checkpoint holds the
files already read and the de-duplication state; the file sink commits each
micro-batch in its own log.  Together they make the output exactly-once: a
stopped query restarted on the same checkpoint resumes where it stopped,
and a page landing twice adds its items once.  When a page was fetched again,
readers see the items of its latest fetch, whichever landed first.

The de-duplication state holds one key per fetched page, not per item, and
keeps it for the life of the query, so a page may land however late.  Large
state belongs in the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``), set on the session
before the first start of a query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keelson.plans.lists import ITEM_COLUMNS, page_items
from keelson.schemas import LIST_PAGES
from keelson.sources.tables import landed_page_json_schema, pages_from_landed_json


def list_item_stream(spark: SparkSession, landing_dir: str,
                     max_files_per_trigger: int | None = None,
                     landed_format: str = "parquet") -> DataFrame:
    """Streaming items of the pages landing in ``landing_dir``.

    ``landed_format`` is 'parquet' for page rows, 'json' for raw page bodies
    landed as ``export_id=<run>/page_no=<n>/*.json``, or 'json_lines' for
    files with a body per line (both are layouts of the batch reader,
    :func:`keelson.sources.tables.read_list_pages_json`).
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if landed_format in ("json", "json_lines"):
        bodies = reader.schema(landed_page_json_schema()).option("multiLine", landed_format == "json").json(landing_dir)
        pages = pages_from_landed_json(bodies)
    elif landed_format == "parquet":
        pages = reader.schema(LIST_PAGES).parquet(landing_dir)
    else:
        raise ValueError(f"landed pages are 'parquet', 'json' or 'json_lines', not {landed_format!r}")
    return page_items(pages.dropDuplicates(["export_id", "page_no", "fetched_at"]), keep_empty=True)


def start_list_stream(spark: SparkSession, landing_dir: str, sink_dir: str, checkpoint: str, *,
                      available_now: bool = True, max_files_per_trigger: int | None = None,
                      processing_time: str = "30 seconds",
                       landed_format: str = "parquet") -> StreamingQuery:
    """Start the unpacking query; ``available_now`` drains what has landed, then stops."""
    writer = (
        list_item_stream(spark, landing_dir, max_files_per_trigger, landed_format).writeStream
        .format("parquet").outputMode("append")
        .option("path", sink_dir).option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=processing_time)
    return writer.start()


def drain_list_stream(spark: SparkSession, landing_dir: str, sink_dir: str, checkpoint: str,
                      max_files_per_trigger: int | None = None,
                      landed_format: str = "parquet") -> None:
    """Process everything landed so far and stop (one resumable run)."""
    q = start_list_stream(spark, landing_dir, sink_dir, checkpoint,
                          max_files_per_trigger=max_files_per_trigger,
                          landed_format=landed_format)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def read_list_stream_output(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The items committed to the sink so far, of the latest fetch of every page."""
    items = spark.read.parquet(sink_dir)
    latest = items.groupBy("export_id", "page_no").agg(F.max("fetched_at").alias("fetched_at"))
    return (items.join(latest, ["export_id", "page_no", "fetched_at"]).filter(F.col("position").isNotNull())
            .select(*ITEM_COLUMNS))
