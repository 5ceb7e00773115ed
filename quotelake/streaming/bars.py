"""Continuously maintained daily bars and monthly summary over a stream of loaded quotes.

Quotes arrive as Parquet files with the stored history's columns. A row is on
time when it has a trading day and was loaded before midnight of that day plus
four days; other rows go to a side table and never reach the bars. The bars are
a streaming aggregation in update mode: each micro-batch emits the bars it
changed and ``foreachBatch`` replaces them in the stored table. It is laid out
by month, as a load that spans years would otherwise write thousands of tiny day
files; the monthly summary is then recomputed for the rewritten months.
Re-running a micro-batch after a failure writes the same rows again, and the
checkpoints make a restart resume where the last run stopped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotelake.operators import bars as B
from quotelake.operators import summary as S
from quotelake.plans import layers
from quotelake.session import ensure_checkpoint_dir, path_exists
from quotelake.sources.tables import QUOTE_COLUMNS

QUOTES_SCHEMA = ("quote_date date, ticker string, open_price decimal(38,10), high_price decimal(38,10), "
                 "low_price decimal(38,10), close_price decimal(38,10), adj_close decimal(38,10), "
                 "volume bigint, seq bigint, source_file string, loaded_at timestamp_ntz")
MAX_DELAY_DAYS = 3
MONTHS = ["Year", "Month"]


def on_time(max_delay_days: int = MAX_DELAY_DAYS) -> Column:
    """Dated rows loaded before midnight of their trading day plus ``max_delay_days + 1`` days."""
    deadline = F.date_add(F.col("Date"), max_delay_days + 1).cast("timestamp_ntz")
    return F.col("Date").isNotNull() & (F.col("LoadedAt") < deadline)


def quote_stream(spark: SparkSession, source_dir: str, files_per_trigger: int = 1) -> DataFrame:
    raw = (spark.readStream.schema(QUOTES_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
           .parquet(source_dir))
    return raw.select([F.col(s).alias(d) for s, d in QUOTE_COLUMNS.items()])


def _by_month(rows: DataFrame, path: str) -> None:
    """Store ``rows`` by their ``Year`` and ``Month``; other months of the table at ``path`` stay as they are.

    Streams run without adaptive execution, which ignores rebalance hints, so
    the rows are dealt out by range: a task then writes few months, and a large
    month is shared by several tasks.
    """
    layers.write_table(rows.repartitionByRange(*MONTHS, "Ticker"), path, MONTHS, replace_partitions_only=True)


def _merge_bars(updated: DataFrame, path: str) -> DataFrame:
    """Replace the bars of ``updated`` in the table at ``path``; returns all bars of the months that it touches."""
    spark = updated.sparkSession
    ensure_checkpoint_dir(spark)
    updated = (updated.select(*B.BAR_COLUMNS).withColumns({"Year": F.year("Date"), "Month": F.month("Date")})
               .checkpoint(eager=True))
    if path_exists(spark, path):
        stored = layers.read_layer(spark, path, updated.columns).where(layers.on_months(updated))
        others = stored.join(updated.select("Date", "Ticker"), ["Date", "Ticker"], "left_anti")
        updated = others.unionByName(updated).checkpoint(eager=True)
    _by_month(updated, path)
    return updated


def start_bar_streams(spark: SparkSession, source_dir: str, store: str, files_per_trigger: int = 1,
                      with_summary: bool = False, available_now: bool = True) -> list[StreamingQuery]:
    """Start the late-row side stream and the bars stream; returns both queries.

    ``store`` receives ``bars/``, ``late/``, optionally ``gold/`` and the two
    checkpoints.
    """
    quotes = quote_stream(spark, source_dir, files_per_trigger)
    ok = on_time()
    late = (quotes.where(~ok | ok.isNull())
            .writeStream.format("parquet").option("path", f"{store}/late")
            .option("checkpointLocation", f"{store}/_checkpoints/late"))
    bars = B.daily_bars(quotes.where(ok))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        months = _merge_bars(batch, f"{store}/bars")
        if with_summary:
            _by_month(S.monthly_summary(months), f"{store}/gold")

    updates = (bars.writeStream.outputMode("update").foreachBatch(upsert)
               .option("checkpointLocation", f"{store}/_checkpoints/bars"))
    if available_now:
        late, updates = late.trigger(availableNow=True), updates.trigger(availableNow=True)
    return [late.start(), updates.start()]


def read_bars(spark: SparkSession, store: str) -> DataFrame:
    return layers.read_started(spark, f"{store}/bars", B.BAR_COLUMNS)


def read_summary(spark: SparkSession, store: str) -> DataFrame:
    return layers.read_started(spark, f"{store}/gold", S.GOLD_COLUMNS)
