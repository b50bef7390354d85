"""Readers and writers for Parquet and CSV data sets, and the catalog."""

from __future__ import annotations

import csv
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepath import schema as S

# CSV dialect of encounter exports: header row, NULL as an empty field, fields
# with a comma or quote enclosed in double quotes with inner quotes doubled, and
# white space kept as written.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


#: Folders of a partitioned table that a task writes side by side. Only rows of further ones are sorted.
OPEN_FOLDERS = 8


def _narrowest(inferred: T.DataType) -> T.DataType:
    """Int, bigint, double or string; Spark infers integers beyond bigint as decimals."""
    if isinstance(inferred, T.DecimalType):
        return T.DoubleType()
    return inferred if isinstance(inferred, (T.IntegerType, T.LongType, T.DoubleType)) else T.StringType()


def csv_headers(spark: SparkSession, path: str) -> list[list[str]]:
    """The header of every CSV file at ``path``; only the first line of each is read."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)
    headers = []
    for name in spark.read.text(path).inputFiles():
        file = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(name))
        stream, codec = file.getFileSystem(conf).open(file), codecs.getCodec(file)
        stream = codec.createInputStream(stream) if codec else stream
        lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        try:
            headers += csv.reader([lines.readLine() or ""])
        finally:
            lines.close()
    return headers


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType | None = None, line_breaks: bool = False
) -> DataFrame:
    """Read CSV with a header; types are inferred unless ``schema`` is given.

    Inference picks, per column, the narrowest of int, bigint, double and string
    that holds every non-empty value, at the cost of one extra pass over the file.
    Set ``line_breaks`` where quoted fields may hold some: each file is then read by one task.
    """
    reader = spark.read.options(**CSV_OPTIONS, multiLine=line_breaks)
    if schema is None:
        found = reader.option("inferSchema", "true").csv(path).schema
        schema = T.StructType([T.StructField(f.name, _narrowest(f.dataType)) for f in found])
    return reader.option("inferSchema", "false").schema(schema).csv(path)


def read_encounters_inferred(spark: SparkSession, path: str, line_breaks: bool = False) -> DataFrame:
    """Read an encounter CSV export with inferred types; the two keys widened to bigint."""
    df = read_csv(spark, path, line_breaks=line_breaks)
    return df.withColumns({c: df[c].cast("bigint") for c in S.BIGINT_COLUMNS if c in df.columns})


def read_encounters(spark: SparkSession, path: str, line_breaks: bool = False) -> DataFrame:
    """Read an encounter CSV export under the declared 50-column schema.

    A file whose header differs from the schema's names or order in any way fails the read;
    a value that does not parse as its type fails it too. Set ``line_breaks`` where quoted fields
    may hold some: each file is then read by one task.
    """
    for header in csv_headers(spark, path):
        if header and header != list(S.ENCOUNTER_COLUMNS):
            raise ValueError(f"the header of a file at {path} is not that of the encounter schema: {header}")
    return (
        spark.read.options(**CSV_OPTIONS, multiLine=line_breaks)
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .schema(S.ENCOUNTER_SCHEMA)
        .csv(path)
    )


def read_parquet(
    spark: SparkSession,
    path: str,
    where: Column | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read Parquet; a filter on a partition column prunes whole directories."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    df = reader.parquet(path)
    return df if where is None else df.where(where)


@contextmanager
def open_folders(spark: SparkSession, most: int = OPEN_FOLDERS) -> Iterator[None]:
    """While the block runs, partitioned writes keep up to ``most`` folders open in each task.

    By default a task sorts its whole rows by folder to write one after the other, which spills.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(most))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    compression: str = "snappy",
) -> str:
    """Replace the Parquet data set at ``path``; optionally one directory per key value.

    The write does not repartition by a partition column: a low-cardinality key
    would leave only a few busy tasks. Each task writes one file per value it holds,
    all of them in one pass if the values are few.
    """
    writer = df.write.mode("overwrite").option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with open_folders(df.sparkSession):
        writer.parquet(path)
    return path


def write_report_csv(df: DataFrame, path: str) -> str:
    """Replace ``path`` with one CSV part file with a header (for small reports only)."""
    df.coalesce(1).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through the Hadoop file system the session uses."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly in ``path``; none where it does not exist."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in fs.listStatus(hpath) if f.isDirectory()] if fs.exists(hpath) else []


def create_empty(spark: SparkSession, path: str) -> None:
    """Create an empty file at ``path``, with the folders above it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(hpath).close()


def table_versions(spark: SparkSession, path: str, done: Sequence[str] = ("_SUCCESS",)) -> tuple[str | None, str]:
    """The newest complete version of the table at ``path`` (None if it has none), and the folder
    for the next one. Versions are the folders v1, v2 and so on; a complete one has a file named as
    in ``done``. The number of a write that stopped midway is not used again."""
    numbers = sorted(int(n[1:]) for n in folder_names(spark, path) if n[:1] == "v" and n[1:].isdigit())
    complete = [n for n in numbers if any(path_exists(spark, f"{path}/v{n}/{name}") for name in done)]
    following = numbers[-1] + 1 if numbers else 1
    return (f"{path}/v{complete[-1]}" if complete else None), f"{path}/v{following}"


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a table registered in the catalog by its name."""
    return spark.table(name)


def register_table(df: DataFrame, name: str) -> str:
    """Register ``df`` in the session catalog under ``name`` (a temporary view)."""
    df.createOrReplaceTempView(name)
    return name
