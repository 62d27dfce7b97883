"""Helpers that several text operators share."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Words whose hashes a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 200_000

#: ASCII capitals to small letters; every other byte stays.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


#: The paths that `stored` has written for the running `only_result`.
WRITTEN: ContextVar[list | None] = ContextVar("written", default=None)


class WordTable(dict):
    """Looks up a word's value, computing it once per distinct word; its size is bounded."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute

    def __missing__(self, word):
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = self.compute(word)
        return value


def shared_folder(spark: SparkSession) -> str:
    """The folder that driver and executors share for intermediate tables."""
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_intermediate"
    )


def stored(df: DataFrame) -> DataFrame:
    """The same rows, written to the shared folder and read back.

    Cuts the lineage: a lost executor costs only the tasks that it was running, and what is read
    twice is computed once. The files go when the application ends. Spark drops shuffle files once the
    driver's garbage is collected; asking for that here frees the disk before the next step.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark).rstrip('/')}/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(jvm_path)
    if WRITTEN.get() is not None:
        WRITTEN.get().append(jvm_path)
    spark._jvm.System.gc()
    return spark.read.schema(df.schema).parquet(path)


def only_result(make: Callable[[], DataFrame]) -> DataFrame:
    """What `make` returns, stored; the tables that it stored on its way go at once."""
    token = WRITTEN.set([])
    try:
        made = make()
        steps = list(WRITTEN.get())
    finally:
        WRITTEN.reset(token)
    result = stored(made)
    for path in steps:
        path.getFileSystem(made.sparkSession._jsc.hadoopConfiguration()).delete(path, True)
    return result


def numbered(df: DataFrame, *order: str) -> DataFrame:
    """Adds `position`: each row's place, from 0, in the order of the given columns.

    Rows are dealt out by range, so no task sees more than its share however often a value occurs;
    ties are broken by the later columns. Only one row count per partition is gathered.
    """
    ids = stored(
        stored(df)  # dealing rows out by range reads them twice
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_id", F.monotonically_increasing_id())
    )
    part, within = F.shiftright("_id", 33), F.col("_id").bitwiseAND((1 << 33) - 1)
    sizes = ids.groupBy(part.alias("_part")).agg(F.count("*").alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    return (
        ids.withColumn("_part", part)
        .join(F.broadcast(starts), "_part")
        .withColumn("position", F.col("_start") + within)
        .drop("_part", "_start", "_id")
    )


def text_bytes(column: str = "text") -> Column:
    """A text column as its UTF-8 bytes, null as none."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def same(left: DataFrame, right: DataFrame, *columns: str) -> Column:
    """Join condition: equal in the columns, null matching null."""
    condition = F.lit(True)
    for name in columns:
        condition &= left[name].eqNullSafe(right[name])
    return condition


def sample_of_each(df: DataFrame, by: str, key: str, about: int) -> DataFrame:
    """About as many rows of each value of `by`, or all where it has fewer, chosen by a hash of the key."""
    counts = {r[by]: r["count"] for r in df.groupBy(by).count().collect()}
    place = F.pmod(F.xxhash64(key), F.lit(1_000_000))
    chosen = F.lit(False)
    for value, count in counts.items():
        chosen |= F.col(by).eqNullSafe(F.lit(value)) & (place < 1_000_000 * about / count)
    return df.where(chosen)
