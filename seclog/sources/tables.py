"""Input readers (declared schemas, no inference) and stored-table readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seclog import schemas as S

INPUTS = {
    "raw_syslog": S.RAW_SYSLOG,
    "win_events": S.WIN_EVENTS,
    "probes": S.PROBES,
    "alert_history": S.ALERT_HISTORY,
    "win_arrivals": S.WIN_ARRIVALS,
    "syslog_arrivals": S.SYSLOG_ARRIVALS,
    "syslog_deliveries": S.SYSLOG_DELIVERIES,
}


def input_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One delivered table, ``<root>/<name>.parquet`` (a file or a folder of files)."""
    return spark.read.schema(INPUTS[name]).parquet(input_path(root, name))


def read_syslog(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "raw_syslog")


def read_windows_events(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "win_events")


def read_probes(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "probes")


def read_alert_history(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "alert_history")


def read_win_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "win_arrivals")


def stream_input(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """Parquet read as a stream with a declared schema: a folder that files land in, or one file.

    The file source watches folders; a single file is addressed through a glob that
    matches only itself.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(_as_stream_path(spark, path))


def stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """A delivered table read as a stream.

    A table delivered as one file arrives as one task per micro-batch; its rows are then
    dealt over the session's cores (a folder of many files is read as it is).
    """
    path = input_path(root, name)
    df = stream_input(spark, path, INPUTS[name], max_files)
    if _as_stream_path(spark, path) != path:
        df = df.repartition(spark.sparkContext.defaultParallelism, "ts")
    return df


def _as_stream_path(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return path[:-1] + "[" + path[-1] + "]"
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def with_partitions(schema: T.StructType, source: bool = False) -> T.StructType:
    names = {f.name for f in schema.fields}
    fields = list(schema.fields)
    if source:
        fields.append(T.StructField("source", T.StringType()))
    if "event_date" not in names:
        fields.append(T.StructField("event_date", T.DateType()))
    fields.append(T.StructField("batch_id", T.StringType()))
    return T.StructType(fields)


#: Stands in the names of batches that replace others. Readers look at such a batch only once it is listed.
SWITCHED = "~"
#: ``into`` replaces the batch ``merged_id`` on that day; without ``merged_id`` it only becomes valid there.
SWITCHES = T.StructType([T.StructField("day", T.DateType()), T.StructField("merged_id", T.StringType()), T.StructField("into", T.StringType())])


def merged_path(store: str, name: str) -> str:
    return f"{store.rstrip('/')}/_merged/{name.replace('/', '_')}"


def read_switches(spark: SparkSession, store: str, name: str) -> DataFrame:
    """Which batches of a table have been replaced, by day, and by which."""
    path = merged_path(store, name)
    if not path_exists(spark, path):
        return spark.createDataFrame([], SWITCHES)
    spark.catalog.refreshByPath(path)
    return spark.read.schema(SWITCHES).parquet(path)


def _valid(table: DataFrame, store: str, name: str) -> DataFrame:
    """Rows of the batches that count. The filter names partition columns only, so Spark skips the other files."""
    parts = {"ingest": f"{name}/source=ingest", "rules": f"{name}/source=rules"} if name == "siem" else {"": name}
    source = F.col("source") if name == "siem" else F.lit("")
    batch = F.concat_ws("/", source, F.col("event_date").cast("string"), "batch_id")
    gone, new = [], []
    for part, path in parts.items():
        for day, merged, into in read_switches(table.sparkSession, store, path).collect():
            (new if merged is None else gone).append(f"{part}/{day}/{merged or into}")
    listed = table.filter(~F.col("batch_id").contains(SWITCHED) | batch.isin(new)) if new else table.filter(~F.col("batch_id").contains(SWITCHED))
    return listed.filter(~batch.isin(gone)) if gone else listed


def read_table(spark: SparkSession, store: str, name: str, schema: T.StructType) -> DataFrame:
    """A stored table ``<store>/<name>`` partitioned by event_date and batch_id.

    Filters on event_date prune partitions. A table that does not exist yet reads as empty.
    """
    full = with_partitions(schema, source=(name == "siem"))
    path = f"{store.rstrip('/')}/{name}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    # Writers add folders below the table; drop any listing of it cached in this session.
    spark.catalog.refreshByPath(path)
    return _valid(spark.read.schema(full).option("basePath", path).parquet(path), store, name)


def read_syslog_lines(spark: SparkSession, path: str, sender_ip: str | None = None, stream: bool = False,
                      max_files: int | None = None) -> DataFrame:
    """Landed syslog text files, one received line per row, as ``raw_syslog``.

    A line ends at LF, CR LF or CR. ``ts`` is the file's modification time (when the collector
    wrote it); the sender is the given address, else a ``sender=<address>`` folder in the file's
    path, else NULL. With ``stream`` the folder is watched, and a micro-batch takes up to
    ``max_files`` new files; a file must appear in it as a whole.
    """
    reader = spark.readStream if stream else spark.read
    if stream and max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    lines = reader.text(path).select(
        F.col("_metadata.file_modification_time").alias("ts"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("value").alias("message"))
    sender = F.lit(sender_ip) if sender_ip else F.nullif(F.regexp_extract("_path", r"sender=([^/]+)", 1), F.lit(""))
    return lines.select("ts", F.lit("syslog").alias("type"), sender.alias("sender_ip"), "message")


WIN_EVENTS_JSON = T.StructType(
    [T.StructField("@timestamp", T.TimestampType())] + [f for f in S.WIN_EVENTS.fields if f.name != "ts"])


def read_windows_json(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Windows events shipped as JSON lines (``@timestamp`` for the event time), declared schema."""
    reader = spark.readStream if stream else spark.read
    df = reader.schema(WIN_EVENTS_JSON).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSS]XXX").json(path)
    return df.withColumnRenamed("@timestamp", "ts").select(*[f.name for f in S.WIN_EVENTS.fields])
