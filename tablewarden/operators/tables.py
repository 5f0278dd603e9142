"""Versioned tables in a shared folder: create, publish, append, evolve.

Spark's Parquet tables support neither ``UPDATE``/``MERGE`` nor renaming a
column, and an overwrite of a table from itself is refused.  A
:class:`TableStore` keeps each table as plain Parquet in a folder of its own:

* ``data-<id>/segment=<name>/`` -- the rows, one folder for each write;
* ``versions/<number>.json`` -- a small pointer: which data folder is current,
  with its schema, column widths and the publisher's notes.

A **publish** writes a new data folder and then its pointer, so readers see the
old or the new version, never a partial one, and a failed write leaves the
previous version visible.  An **append** adds a segment to the current data
folder.  It is written beside the table and moved into place when complete, so
a run is in the log whole or not at all.  A segment's name is taken once, which
makes repeated appends (a restarted stream) harmless.  Appends leave the
pointer alone: reading a table takes its newest pointer and one Parquet scan,
however many appends came before.

Moving a folder is atomic on HDFS and local file systems.  There is one writer
per table; a second one that publishes the same version number fails.
"""

from __future__ import annotations

import json
import re
import uuid
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class TableExistsError(ValueError):
    pass


class TableNotFoundError(ValueError):
    pass


class TooWideError(ValueError):
    """A value is wider than its column allows."""


@dataclass(frozen=True)
class TableState:
    """What a version's pointer holds.

    ``widths`` are the declared byte widths of text columns; those of columns
    that were added by :meth:`TableStore.add_column` are ``enforced``.
    ``adopted`` is a folder of rows that belongs to someone else.
    """

    version: int
    data: str
    schema: T.StructType
    widths: dict = field(default_factory=dict)
    enforced: list = field(default_factory=list)
    meta: dict = field(default_factory=dict)
    adopted: str | None = None


def _has(schema: T.StructType, name: str) -> bool:
    return any(f.name.lower() == name.lower() for f in schema.fields)


class TableStore:
    """Tables kept under ``root`` (a folder shared by the cluster)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- files -----------------------------------------------------------------
    def _path(self, path: str):
        """``path`` for Hadoop, and the file system that it lies in."""
        found = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return found, found.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _move(self, source: str, target: str) -> bool:
        """Move a new file or folder into place; False if the place is taken."""
        (old, fs), (new, _) = self._path(source), self._path(target)
        fs.mkdirs(new.getParent())
        return not fs.exists(new) and fs.rename(old, new)

    # -- reading -------------------------------------------------------------
    def _version(self, name: str) -> int:
        """Number of the newest version, 0 without one."""
        folder, fs = self._path(f"{self._dir(name)}/versions")
        if not fs.exists(folder):
            return 0
        return max((int(s.getPath().getName()[:-5]) for s in fs.listStatus(folder)), default=0)

    def exists(self, name: str) -> bool:
        return self._version(name) > 0

    def state(self, name: str) -> TableState:
        version = self._version(name)
        if not version:
            raise TableNotFoundError(f"table {name} does not exist in {self.root}")
        text = self.spark.read.text(f"{self._dir(name)}/versions/{version:010d}.json", wholetext=True).first()[0]
        found = json.loads(text)
        return TableState(**{**found, "schema": T.StructType.fromJson(found["schema"])})

    def _scan(self, state: TableState, segment: str = "") -> DataFrame:
        names = [f.name for f in state.schema.fields]
        folder, fs = self._path(f"{state.data}/{segment}")
        parts = []
        if fs.exists(folder):
            parts.append(self.spark.read.schema(state.schema).parquet(folder.toString()).select(*[F.col(f"`{n}`") for n in names]))
        if state.adopted and not segment:
            parts.append(self.spark.read.schema(state.schema).parquet(state.adopted))
        return reduce(DataFrame.unionByName, parts) if parts else self.spark.createDataFrame([], state.schema)

    def read(self, name: str) -> DataFrame:
        """The current version of ``name`` with its current schema."""
        return self._scan(self.state(name))

    def view(self, name: str, view_name: str | None = None) -> DataFrame:
        """Point the temporary view ``view_name`` (default ``name``) at the current version."""
        df = self.read(name)
        df.createOrReplaceTempView(view_name or name)
        return df

    def has_segment(self, name: str, segment: str) -> bool:
        """Whether ``segment`` was already appended to the current version of ``name``."""
        if not self.exists(name):
            return False
        folder, fs = self._path(f"{self.state(name).data}/segment={segment}")
        return fs.exists(folder)

    # -- writing -------------------------------------------------------------
    def _point(self, name: str, state: TableState) -> DataFrame:
        """Make ``state`` the newest version of ``name``."""
        text = json.dumps({**asdict(replace(state, schema=None)), "schema": state.schema.jsonValue()})
        draft = f"{self._dir(name)}/draft-{uuid.uuid4().hex}"
        path, fs = self._path(draft)
        out = fs.create(path, False)
        out.write(bytearray(text.encode("utf-8")))
        out.close()
        if not self._move(draft, f"{self._dir(name)}/versions/{state.version:010d}.json"):
            raise RuntimeError(f"version {state.version} of {name} was published by another writer")
        return self._scan(state)

    def _new_data(self, name: str) -> str:
        return f"{self._dir(name)}/data-{uuid.uuid4().hex}"

    def _refuse_wide(self, name: str, df: DataFrame, state: TableState) -> None:
        wide = {c: F.count_if(F.octet_length(f"`{c}`") > state.widths[c]) for c in state.enforced if c in df.columns}
        if wide:
            counts = df.agg(*[n.alias(c) for c, n in wide.items()]).first().asDict()
            if any(counts.values()):
                raise TooWideError(f"{name} was not changed, values wider than declared: {({c: n for c, n in counts.items() if n})}")

    def create_table(self, name: str, schema: T.StructType, widths: dict | None = None) -> DataFrame:
        """An empty table with ``schema``; fails when ``name`` exists."""
        if self.exists(name):
            raise TableExistsError(f"table {name} already exists")
        return self._point(name, TableState(1, self._new_data(name), schema, widths or {}))

    def adopt(self, name: str, path: str, schema: T.StructType, widths: dict | None = None) -> DataFrame:
        """Make existing Parquet data at ``path`` the first version of ``name``, without copying."""
        if self.exists(name):
            raise TableExistsError(f"table {name} already exists")
        return self._point(name, TableState(1, self._new_data(name), schema, widths or {}, adopted=path))

    def publish(
        self, name: str, df: DataFrame, widths: dict | None = None, verify_rows: bool = False, meta: dict | None = None
    ) -> DataFrame:
        """Write ``df`` as the new version of ``name`` and make it visible.

        With ``verify_rows`` the written row count is compared with the
        source's first.  ``meta`` (for instance a watermark) is kept in the same
        pointer, so it becomes visible together with the data.  Columns keep
        their widths unless ``widths`` names others; values too wide for an
        added column are refused.
        """
        old = self.state(name) if self.exists(name) else TableState(0, "", df.schema)
        enforced = [c for c in old.enforced if c in df.columns]
        kept = {c: w for c, w in old.widths.items() if widths is None or c in enforced}
        state = TableState(old.version + 1, self._new_data(name), df.schema, {**(widths or {}), **kept}, enforced, meta or {})
        df.write.parquet(f"{state.data}/segment=published")
        written = self._scan(state)
        self._refuse_wide(name, written, state)
        if verify_rows:
            rows, expected = written.count(), df.count()
            if rows != expected:
                raise RuntimeError(f"copy of {name} has {rows} rows, source {expected}; not published")
        return self._point(name, state)

    def append(self, name: str, df: DataFrame, segment: str | None = None) -> DataFrame:
        """Append ``df`` as one segment; returns the appended rows as stored.

        If ``segment`` names one that is already there, nothing is added.
        """
        state = self.state(name)
        segment = segment or uuid.uuid4().hex
        if not re.fullmatch(r"[\w-]+", segment):
            raise ValueError(f"{segment!r} is no name for a segment")
        names = [f.name for f in state.schema.fields]
        if [c.lower() for c in df.columns] != [c.lower() for c in names]:
            raise ValueError(f"columns {df.columns} do not match {names}")
        if not self.has_segment(name, segment):
            aligned = df.select(*[df[c].cast(f.dataType).alias(f.name) for c, f in zip(df.columns, state.schema.fields)])
            draft = f"{self._dir(name)}/draft-{uuid.uuid4().hex}"
            aligned.write.parquet(draft)
            self._refuse_wide(name, self.spark.read.schema(state.schema).parquet(draft), state)
            self._move(draft, f"{state.data}/segment={segment}")
        return self._scan(state, f"segment={segment}")

    # -- schema changes --------------------------------------------------------
    def add_column(self, name: str, column: str, dtype: T.DataType, width: int | None = None) -> DataFrame:
        """Append a nullable column; existing rows read NULL; no data is rewritten.

        Fails, changing nothing, when a column of that name exists in any case.
        Later writes with a value of more than ``width`` bytes in it are refused.
        """
        old = self.state(name)
        if _has(old.schema, column):
            raise ValueError(f"column {column} already exists in {name}")
        schema = T.StructType(old.schema.fields + [T.StructField(column, dtype, True)])
        limit = {} if width is None else {column: width}
        return self._point(name, replace(old, version=old.version + 1, schema=schema, widths={**old.widths, **limit}, enforced=[*old.enforced, *limit]))

    def rename_column(self, name: str, old: str, new: str) -> DataFrame:
        """Rename ``old`` to ``new`` keeping values, type, width and position.

        Fails, changing nothing, when ``old`` is missing or ``new`` is taken
        (names compared ignoring case).  The data is rewritten as a new
        version because Parquet files keep their column names.
        """
        st = self.state(name)
        if not _has(st.schema, old):
            raise ValueError(f"column {old} does not exist in {name}")
        if _has(st.schema, new):
            raise ValueError(f"column {new} already exists in {name}")
        actual = next(f.name for f in st.schema.fields if f.name.lower() == old.lower())
        names = {f.name: new if f.name == actual else f.name for f in st.schema.fields}
        df = self._scan(st)
        renamed = df.select(*[df[c].alias(n) for c, n in names.items()])
        state = replace(st, version=st.version + 1, data=self._new_data(name), schema=renamed.schema, adopted=None,
                        widths={names.get(k, k): v for k, v in st.widths.items()}, enforced=[names[c] for c in st.enforced])
        renamed.write.parquet(f"{state.data}/segment=published")
        return self._point(name, state)


# -- the table operations as functions of a table folder ------------------------------------------
def create_table(spark: SparkSession, name: str, schema: T.StructType, path: str, widths: dict | None = None) -> DataFrame:
    """An empty typed table ``name`` under ``path``; fails when the name exists."""
    return TableStore(spark, path).create_table(name, schema, widths)


def publish_table(df: DataFrame, name: str, path: str, widths: dict | None = None) -> DataFrame:
    """Make ``df`` the visible contents of ``name`` under ``path`` once fully written."""
    return TableStore(df.sparkSession, path).publish(name, df, widths=widths)


def add_column(spark: SparkSession, name: str, column: str, dtype: T.DataType, path: str, width: int | None = None) -> DataFrame:
    """Append a nullable column to ``name``; existing rows read NULL."""
    return TableStore(spark, path).add_column(name, column, dtype, width)


def rename_column(spark: SparkSession, name: str, old: str, new: str, path: str) -> DataFrame:
    """Rename a column of ``name`` keeping its values, type, width and position."""
    return TableStore(spark, path).rename_column(name, old, new)
