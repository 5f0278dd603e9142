"""Reading tables locally and through named links.

A *link* names another store of tables, the way a database link does: a
folder of Parquet tables (``format="parquet"``) or a JDBC source
(``format="jdbc"``).  Credentials never go into the registry or the log; the
caller supplies them in ``Link.options`` at run time.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tablewarden.sources.schemas import DECLARED


@dataclass(frozen=True)
class Link:
    """A named store of tables.

    ``location`` is a folder for file formats (each table is
    ``<location>/<table>.<format>``, a file or a folder of files) and a JDBC
    URL for ``jdbc``.  ``options`` go to the reader unchanged.
    """

    name: str
    location: str
    format: str = "parquet"
    options: dict = field(default_factory=dict)

    def path(self, table: str) -> str:
        return f"{self.location.rstrip('/')}/{table}.{self.format}"


def warehouse_link(location: str, name: str = "warehouse") -> Link:
    """The link to the warehouse that holds the business tables."""
    return Link(name=name, location=location, format="parquet")


def _declared(table: str, schema: T.StructType | None) -> T.StructType | None:
    if schema is not None:
        return schema
    declared = DECLARED.get(table.lower())
    # A copy, so that a caller extending the schema cannot change the declaration.
    return None if declared is None else T.StructType.fromJson(declared.jsonValue())


def jdbc_options(
    table: str,
    link: Link,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> dict[str, str]:
    """Options of Spark's JDBC reader for ``table`` of ``link``.

    With a numeric ``partition_column`` the table is read in ``num_partitions``
    parallel queries.  The bounds only split the key range; they never filter
    rows.  The link's own options win.
    """
    options = {"url": link.location, "dbtable": table, "preferTimestampNTZ": "true"}
    if partition_column is not None:
        if lower_bound is None or upper_bound is None:
            raise ValueError(f"reading {table} by {partition_column} needs both bounds")
        options |= {
            "partitionColumn": partition_column, "lowerBound": str(lower_bound), "upperBound": str(upper_bound),
            "numPartitions": str(num_partitions or 8),
        }
    return options | {k: str(v) for k, v in link.options.items()}


def conform_declared(df: DataFrame, declared: T.StructType | None, what: str) -> DataFrame:
    """``df`` with the declared columns, names and types; databases return names in any case."""
    if declared is None:
        return df
    by_lower = {c.lower(): c for c in df.columns}
    missing = [f.name for f in declared.fields if f.name.lower() not in by_lower]
    if missing:
        raise ValueError(f"{what} lacks declared columns {missing}")
    return df.select(*[df[by_lower[f.name.lower()]].cast(f.dataType).alias(f.name) for f in declared.fields])


def scan_linked(
    spark: SparkSession,
    table: str,
    link: Link,
    schema: T.StructType | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read every row of ``table`` through ``link`` with its declared schema.

    File links read with the declared schema, so a column of another type fails
    the read instead of being silently reinterpreted, and filters and column
    selections reach the Parquet scan.  JDBC links read in parallel when a
    numeric partition column and its bounds are given (the bounds only split
    the key range; they never filter rows) and keep zone-less timestamps.
    """
    declared = _declared(table, schema)
    if link.format == "jdbc":
        options = jdbc_options(table, link, partition_column, lower_bound, upper_bound, num_partitions)
        return conform_declared(spark.read.format("jdbc").options(**options).load(), declared, f"{table} through link {link.name}")
    reader = spark.read.options(**link.options)
    if declared is not None:
        reader = reader.schema(declared)
    return reader.format(link.format).load(link.path(table))


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read every row of a table or view of the session catalog, in no set order."""
    return spark.table(name)


def stream_linked(
    spark: SparkSession,
    table: str,
    link: Link,
    schema: T.StructType | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read ``table`` of a file link as a stream of arriving files.

    New files of the table (``<table>.<format>`` itself, or the files of that
    folder) become micro-batches.  Old files are not skipped, whatever their
    age, so that a restart from an empty checkpoint sees the whole table.
    """
    declared = _declared(table, schema)
    if declared is None:
        raise ValueError(f"a stream needs a declared schema for {table}")
    reader = spark.readStream.schema(declared).option("maxFileAge", "36500d").options(**link.options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    reader = reader.format(link.format)
    path = link.path(table)
    if _is_single_file(spark, path):
        return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).load(path.rsplit("/", 1)[0])
    return reader.load(path)


def _is_single_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is one file rather than a folder of files."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()
