"""Catalog tables over Parquet folders, replaced without ever overwriting in place.

Overwriting a Parquet path that the same job reads deletes its input, so every
replacement writes the new state to a fresh folder and then repoints the catalog
table with ``ALTER TABLE ... SET LOCATION``. A write that fails leaves the table
on its previous folder, readable and unchanged. Appends add files to the current
folder through the normal output committer, which publishes them only on success.
Old folders are left for the caller's retention policy.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.functions.columns import col, q
from lakeload.functions.widening import with_types

#: Table property that holds the columns whose type is wider than in the table's files.
_WIDENED = "lakeload.widened"


def _split(name: str) -> tuple[str, str]:
    db, _, table = name.rpartition(".")
    if not db:
        raise ValueError(f"table name {name!r} must be qualified as database.table")
    return db, table


def _ident(name: str) -> str:
    db, table = _split(name)
    return f"{q(db)}.{q(table)}"


class TableStore:
    """Tables of one deployment: their data lives under ``root``.

    ``bronze`` and ``silver`` name the databases for raw and curated tables.
    """

    def __init__(self, spark: SparkSession, root: str, bronze: str = "bronze", silver: str = "silver"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.bronze = bronze
        self.silver = silver

    # -- names -----------------------------------------------------------------
    def bronze_table(self, name: str) -> str:
        return f"{self.bronze}.{name}"

    def silver_table(self, name: str) -> str:
        return f"{self.silver}.{name}"

    def qualify_target(self, target: str) -> str:
        """Map a manifest target such as 'silver.dim_store' to this store's database."""
        db, table = _split(target)
        if db == "silver":
            return self.silver_table(table)
        if db == "bronze":
            return self.bronze_table(table)
        return target

    # -- filesystem ------------------------------------------------------------
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def path_exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def ensure_database(self, db: str) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {q(db)} LOCATION '{self.root}/{db}.db'")

    # -- catalog ---------------------------------------------------------------
    def exists(self, name: str) -> bool:
        if self.spark.catalog.tableExists(name):
            return True
        if not self.spark.catalog.tableExists(f"{name}__retyped"):
            return False
        self._take_name(name)  # an earlier run died between the two steps of `_retype`
        return True

    def read(self, name: str) -> DataFrame:
        """The table's rows; columns that were widened since their files were written are cast."""
        types = self._widened(name)
        return with_types(self.spark.table(name), types) if types else self.spark.table(name)

    # -- column types ----------------------------------------------------------
    def _widened(self, name: str) -> dict[str, T.DataType]:
        held = [r["value"] for r in self.spark.sql(f"SHOW TBLPROPERTIES {_ident(name)}").collect() if r["key"] == _WIDENED]
        return {f.name: f.dataType for h in held for f in T.StructType.fromJson(json.loads(bytes.fromhex(h))).fields}

    def widen(self, name: str, types: dict[str, T.DataType]) -> None:
        """Give columns of ``name`` wider types. No file is rewritten: ``read`` casts until the next write."""
        have = {f.name: f.dataType.simpleString() for f in self.read(name).schema.fields}
        wider = {c: t for c, t in types.items() if have[c] != t.simpleString()}
        if wider:
            fields = [T.StructField(c, t) for c, t in (self._widened(name) | wider).items()]
            # In hex, since Spark hides property values that hold words such as "token".
            value = T.StructType(fields).json().encode().hex()
            self.spark.sql(f"ALTER TABLE {_ident(name)} SET TBLPROPERTIES ('{_WIDENED}' = '{value}')")

    def _take_name(self, name: str) -> None:
        self.spark.sql(f"ALTER TABLE {_ident(name + '__retyped')} RENAME TO {_ident(name)}")

    def _retype(self, name: str, schema: T.StructType, folder: str) -> None:
        """Point ``name`` to ``folder`` with new column types, which Spark can't alter in place.

        The new table exists before the old one goes, and ``exists`` finishes the renaming if this run can't. No files are dropped.
        """
        columns = ", ".join(f"{q(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
        self.spark.sql(f"DROP TABLE IF EXISTS {_ident(name + '__retyped')}")
        self.spark.sql(f"CREATE TABLE {_ident(name + '__retyped')} ({columns}) USING parquet LOCATION '{folder}'")
        self.spark.sql(f"DROP TABLE {_ident(name)}")
        self._take_name(name)

    def location(self, name: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {_ident(name)}").collect()
        for r in rows:
            if r[0] == "Location":
                return r[1]
        raise RuntimeError(f"table {name} has no location")

    def _next_folder(self, name: str) -> str:
        db, table = _split(name)
        n = 1
        if self.exists(name):
            m = re.search(r"/v(\d+)$", self.location(name).rstrip("/"))
            n = int(m.group(1)) + 1 if m else 1
        base = f"{self.root}/{db}.db/{table}"
        while self.path_exists(f"{base}/v{n:06d}"):
            n += 1
        return f"{base}/v{n:06d}"

    def add_columns(self, name: str, schema: T.StructType) -> None:
        """Widen ``name`` in place with the columns of ``schema`` it lacks."""
        self._sync_schema(name, schema)
        self.spark.catalog.refreshTable(name)

    def _sync_schema(self, name: str, schema: T.StructType) -> None:
        """Add columns the new data has and the catalog table lacks."""
        have = {f.name: f.dataType for f in self.read(name).schema.fields}
        extra = [f for f in schema.fields if f.name not in have]
        changed = [f.name for f in schema.fields if f.name in have and have[f.name] != f.dataType]
        if changed:
            raise ValueError(f"cannot change the type of column(s) {changed} of {name}")
        if extra:
            cols = ", ".join(f"{q(f.name)} {f.dataType.simpleString()}" for f in extra)
            self.spark.sql(f"ALTER TABLE {_ident(name)} ADD COLUMNS ({cols})")

    def replace(self, name: str, df: DataFrame) -> str:
        """Write ``df`` as the new content of ``name``; returns the new folder.

        The table gains any new columns (S6); dropping or retyping a column raises.
        """
        db, _ = _split(name)
        self.ensure_database(db)
        folder = self._next_folder(name)
        df.write.mode("errorifexists").parquet(folder)
        if self.exists(name):
            self._sync_schema(name, df.schema)
            if self._widened(name):
                self._retype(name, self.read(name).schema, folder)
            else:
                self.spark.sql(f"ALTER TABLE {_ident(name)} SET LOCATION '{folder}'")
            self.spark.catalog.refreshTable(name)
        else:
            self.spark.sql(f"CREATE TABLE {_ident(name)} USING parquet LOCATION '{folder}'")
        return folder

    def append(self, name: str, df: DataFrame) -> None:
        """Add the rows of ``df`` to ``name``, matching columns by name.

        Columns the table lacks are added first; table columns the rows lack are
        written as NULL. After a column was widened, the first append writes the whole table with its new types.
        """
        if not self.exists(name):
            self.replace(name, df)
            return
        if self._widened(name):
            self.replace(name, self.read(name).unionByName(df, allowMissingColumns=True))
            return
        self._sync_schema(name, df.schema)
        schema = self.spark.table(name).schema
        aligned = df.select(
            *[
                (col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                for f in schema.fields
            ]
        )
        aligned.write.mode("append").parquet(self.location(name))
        self.spark.catalog.refreshTable(name)
