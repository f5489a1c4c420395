"""Finding tables by ``(schema, table)`` name.

Rules and groups name their tables as ``schema.table``.  A resolver maps such a
name to a ``DataFrame``; evaluation never does I/O of its own.  Two resolvers
ship: one for Parquet files laid out as ``<folder>/<table>.parquet`` and one for
tables registered in the Spark catalog.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


class UnknownTable(LookupError):
    pass


class TableResolver:
    """Base resolver; subclasses implement ``load``."""

    def __call__(self, schema: str | None, table: str) -> DataFrame:
        return self.load(schema, table)

    def load(self, schema: str | None, table: str) -> DataFrame:
        raise NotImplementedError

    def exists(self, schema: str | None, table: str) -> bool:
        try:
            self.load(schema, table)
            return True
        except UnknownTable:
            return False


class ParquetFolder(TableResolver):
    """Tables stored as ``<folder>/<table>.parquet``.

    ``schemas`` maps each schema name to the tables it holds; a name outside the
    map is unknown.  With ``schemas=None`` every table in the folder belongs to
    every schema.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schemas: Mapping[str, Sequence[str]] | None = None,
    ):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.schemas = {k: set(v) for k, v in schemas.items()} if schemas is not None else None
        self._cache: dict[str, DataFrame] = {}

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def load(self, schema: str | None, table: str) -> DataFrame:
        schema = schema.strip() if schema else schema
        table = table.strip()
        if self.schemas is not None:
            if schema is None:
                if not any(table in tables for tables in self.schemas.values()):
                    raise UnknownTable(f"table {table} is in no known schema")
            elif table not in self.schemas.get(schema, ()):
                raise UnknownTable(f"unknown table {schema}.{table}")
        if table not in self._cache:
            try:
                self._cache[table] = self.spark.read.parquet(self.path(table))
            except AnalysisException as exc:
                if "PATH_NOT_FOUND" not in str(exc):
                    raise
                raise UnknownTable(f"cannot read {self.path(table)}: {exc}") from exc
        return self._cache[table]


class CatalogTables(TableResolver):
    """Tables registered in the Spark catalog as ``schema.table``."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def load(self, schema: str | None, table: str) -> DataFrame:
        name = f"{schema.strip()}.{table.strip()}" if schema else table.strip()
        if not self.spark.catalog.tableExists(name):
            raise UnknownTable(f"unknown table {name}")
        return self.spark.table(name)


class FunctionResolver(TableResolver):
    """Adapts any ``(schema, table) -> DataFrame`` callable."""

    def __init__(self, fn: Callable[[str | None, str], DataFrame]):
        self.fn = fn

    def load(self, schema: str | None, table: str) -> DataFrame:
        return self.fn(schema, table)
