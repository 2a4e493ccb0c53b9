"""Path-based, append-only tables in Parquet or Delta format."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructType

from roomtide.schemas import BRONZE, SILVER, build_schema
from roomtide.sources.checkpoints import (
    PROCESSING_TIME_TRIGGER,
    Trigger,
    validate_checkpoint,
)
from roomtide.sources.connectors import require_connector
from roomtide.sources.landing import UNLIMITED_FILE_AGE_OPTIONS
from roomtide.sources.live_tables import LIVE_TABLES, LiveTable
from roomtide.sources.storage import Location
from roomtide.sources.versioned import VersionedTable

# Spark's file sink logs committed batches in this subfolder. Readers see only the logged files.
_SINK_LOG = "_spark_metadata"

# Partition column that routes a single streaming write to multiple tables.
ROUTE = "route"


class MixedWritersError(RuntimeError):
    """Mixing batch and streaming appends in a Parquet folder would hide rows from readers."""


@dataclass(frozen=True)
class AppendTable:
    """An append-only table, created on first write.

    Attributes:
        path: The table's folder.
        schema: The table schema, which allows reading it while it is still empty.
        format: ``parquet`` or ``delta``.
        route: Set if this is one of several tables that a single stream writes under ``path``.
    """

    path: str
    schema: StructType
    format: str = "parquet"
    route: str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read a snapshot of the committed rows. Later appends do not change the result."""
        return self._own_rows(self._reader(spark, spark.read).load(self.path))

    def read_stream(self, spark: SparkSession, **options: str) -> DataFrame:
        """Stream existing and new rows, delivering each once per checkpoint."""
        reader = self._reader(spark, spark.readStream).options(
            **(UNLIMITED_FILE_AGE_OPTIONS | options)
        )
        # The file source accepts only folders and globs, so express a single file as a glob.
        is_file = Location(spark, self.path).is_file()
        path = f"{self.path[:-1]}[{self.path[-1]}]" if is_file else self.path
        return self._own_rows(reader.load(path))

    def append(self, df: DataFrame) -> None:
        """Append a batch DataFrame. Parquet commits are not atomic: files appear one at a time."""
        spark = df.sparkSession
        require_connector(spark, self.format)
        if (Location(spark, self.path) / _SINK_LOG).exists():
            raise MixedWritersError(
                f"{self.path} belongs to a stream; append to another path"
            )
        df.select(*self.schema.names).write.format(self.format).mode("append").save(
            self.path
        )

    def append_stream(
        self, df: DataFrame, checkpoint: str, trigger: Trigger = PROCESSING_TIME_TRIGGER
    ) -> StreamingQuery:
        """Start appending the stream ``df``, writing each batch exactly once across restarts.

        If ``df`` has a `ROUTE` column, each route becomes a separate table under ``path``.
        The input is then read once, and each batch is committed atomically across all routes.
        """
        spark = df.sparkSession
        require_connector(spark, self.format)
        if self.format != "delta":
            self._require_own_folder(spark, checkpoint)
        writer = (
            df.writeStream.format(self.format).outputMode("append").trigger(**trigger)
        )
        if ROUTE in df.columns:
            writer = writer.partitionBy(ROUTE)
        return writer.option("checkpointLocation", checkpoint).start(self.path)

    def _reader(self, spark: SparkSession, reader):
        require_connector(spark, self.format)
        if self.format == "delta":
            return reader.format("delta")
        schema = (
            build_schema(self.schema, **{ROUTE: StringType()})
            if self.route
            else self.schema
        )
        return reader.format(self.format).schema(schema)

    def _own_rows(self, df: DataFrame) -> DataFrame:
        if self.route:
            df = df.filter(col(ROUTE) == self.route)
        return df.select(*self.schema.names)

    def _require_own_folder(self, spark: SparkSession, checkpoint: str) -> None:
        folder = Location(spark, self.path)
        log = folder / _SINK_LOG
        if not log.exists() and any(
            not name.startswith((".", "_")) for name in folder.names()
        ):
            raise MixedWritersError(
                f"{self.path} was written in batch; stream to another path"
            )
        validate_checkpoint(spark, checkpoint, self.path, log.last_number())


def bronze_table(path: str, table_format: str = "parquet") -> AppendTable:
    """Return the Bronze table of valid readings ingested from files."""
    return AppendTable(path, BRONZE, table_format)


def silver_table(path: str, table_format: str = "parquet") -> AppendTable:
    """Return the Silver table of valid readings ingested from messages, with lineage columns."""
    return AppendTable(path, SILVER, table_format)


def read_table(
    spark: SparkSession,
    path: str,
    table_format: str = "parquet",
    route: str | None = None,
) -> DataFrame:
    """Read the committed rows of any table written by this library, using its stored schema."""
    if VersionedTable.exists(spark, path):
        version = VersionedTable.open(spark, path)
        if LIVE_TABLES in version.notes:
            return LiveTable.named(version, route).read(version)
        return version.read()
    require_connector(spark, table_format)
    df = spark.read.format(table_format).load(path)
    return df.filter(col(ROUTE) == route).drop(ROUTE) if route else df
