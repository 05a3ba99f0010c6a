"""Parquet sinks and scans of the medallion tables.

Writes are replay-safe: a table partitioned by ``batch_id`` is written with dynamic
partition overwrite, so writing a batch again replaces exactly that batch's partition
and leaves every other batch untouched.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: About the most rows that a single task sorts and writes.
ROWS_PER_TASK = 1_000_000


def by_batch(df: DataFrame) -> DataFrame:
    """Distribute rows of many batches over all tasks, each batch to one task, or to as many
    as its rows need.  ``df`` is read three times, so it should be persisted or cheap."""
    tasks = F.ceil(F.count(F.lit(1)) / ROWS_PER_TASK)
    sizes = df.groupBy(F.col("batch_id").alias("_batch")).agg(tasks.alias("_tasks"))
    spread = df.join(sizes, F.col("batch_id") == F.col("_batch"))
    count = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 2 * df.count() // ROWS_PER_TASK)
    share = F.pmod(F.xxhash64(*df.columns), F.col("_tasks"))
    return spread.withColumn("_share", share).repartition(count, "batch_id", "_share").select(*df.columns)


def write_batches(df: DataFrame, path: str) -> None:
    """Replace a whole table of many batches, partitioned by ``batch_id``."""
    (by_batch(df).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("batch_id").parquet(path))


def replace_batches(df: DataFrame, path: str, first: int, last: int) -> None:
    """Make ``df`` all that a table holds of batches ``first`` to ``last``; batches without
    rows now become empty, and others stay as they are."""
    spark = df.sparkSession
    stored = scan(spark, path, "batch_id bigint").where(F.col("batch_id").between(first, last)).distinct()
    emptied = [r.batch_id for r in stored.join(df.select("batch_id").distinct(), "batch_id", "left_anti").collect()]
    (by_batch(df).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))
    nothing = spark.createDataFrame([], df.drop("batch_id").schema)
    for batch in emptied:
        write_table(nothing, f"{path}/batch_id={batch}")


def write_partitions(df: DataFrame, path: str, partition_by: list[str] | dict[str, int]) -> None:
    """Replace the partitions present in ``df``; other partitions stay as they are.
    Rows are first rebalanced on the partition columns, so a table partition is
    written by few tasks instead of every task, while adaptive execution splits a
    partition too big for one task (a hot Kafka partition, say) across several.

    Given values beside the column names, all rows belong to that one partition and are
    written from where they lie."""
    if isinstance(partition_by, dict):
        write_table(df, "/".join([path, *(f"{name}={value}" for name, value in partition_by.items())]))
        return
    (df.hint("rebalance", *partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the whole table: a rerun of the same job writes no row twice."""
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def scan(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a whole table; a missing or empty table is an empty DataFrame of the given
    schema, while any other read error is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if getattr(err, "getCondition", lambda: None)() == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], schema)
        raise


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists (read through Hadoop's file system)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file and put it in place of the last one in a single rename, so
    that readers see either the old or the new one, whole."""
    jvm = spark.sparkContext._jvm
    hadoop = jvm.org.apache.hadoop.fs
    target, staging = hadoop.Path(path), hadoop.Path(path + ".inprogress")
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = target.getFileSystem(conf).create(staging, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    rename = getattr(hadoop, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    files = hadoop.FileContext.getFileContext(target.getFileSystem(conf).makeQualified(target).toUri(), conf)
    files.rename(staging, target, options)


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made during this run."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def batch_folders(spark: SparkSession, path: str, last: int) -> list[str]:
    """The folders of a table's batches up to ``last``."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/batch_id=*")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    folders = [status.getPath().toString() for status in found or ()]
    return [f for f in folders if f.rsplit("=", 1)[1].isdigit() and int(f.rsplit("=", 1)[1]) <= last]


def claim_root(spark: SparkSession, root: str, owner: str) -> None:
    """Tie a table root to one owner (a writer's checkpoint): the first writer records
    it, and a different owner is refused.  Batch ids restart with a new checkpoint,
    so a second query writing the same root would overwrite the first one's batches."""
    marker = f"{root.rstrip('/')}/_owner"
    current = read_text_file(spark, marker)
    if current is None:
        write_text_file(spark, marker, owner)
    elif current.strip() != owner:
        raise ValueError(f"{root} belongs to the query checkpointed at {current.strip()}, not {owner}")


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Contents of a small marker file, or None when it does not exist."""
    if not exists(spark, path):
        return None
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    source = fs.open(hpath)
    try:
        return bytes(source.readAllBytes()).decode("utf-8")
    finally:
        source.close()
