"""Per-user schemas in the catalog."""

import re
import uuid
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import SparkSession

from fundlake.runtime import new_folder
from fundlake.sources import files
from fundlake.sources.tables import Partitioning, Table, sql_string_literal

SESSION_CATALOG = "spark_catalog"


def require_catalog(spark: SparkSession, catalog: str) -> None:
    """Raise ``ValueError`` if the catalog is not available in the session.

    Also checks the session config, because catalog plugins are listed only after their first use.
    """
    if catalog == SESSION_CATALOG or spark.conf.get(
        f"spark.sql.catalog.{catalog}", None
    ):
        return
    available_catalogs = [entry.name for entry in spark.catalog.listCatalogs()]
    if catalog not in available_catalogs:
        raise ValueError(
            f"Catalog {catalog!r} is missing; create it or choose from {available_catalogs}"
        )


@dataclass(frozen=True)
class Namespace:
    """A user's schemas, named ``<catalog>.<prefix>_user<usernumber>_<layer>`` and stored under ``root``.

    The catalog is validated on construction, so a job with a missing catalog fails before it writes. Tables
    updated by key rather than by date have ``buckets`` partitions; aim for a few gigabytes per partition.
    """

    spark: SparkSession
    root: str
    usernumber: str = "0"
    catalog: str = SESSION_CATALOG
    prefix: str = "sch"
    buckets: int = 16
    _created: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def __post_init__(self) -> None:
        for identifier in (self.usernumber, self.catalog, self.prefix):
            if not re.fullmatch(r"\w+", identifier, re.ASCII):
                raise ValueError(f"{identifier!r} cannot be part of a schema name")
        require_catalog(self.spark, self.catalog)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Namespace":
        """Create an empty namespace in shared storage, for a job that must start with no existing tables."""
        return cls(
            spark,
            new_folder(spark, "tables"),
            prefix=f"scratch_{uuid.uuid4().hex[:12]}",
        )

    def schema(self, layer: str) -> str:
        """Return the qualified name of a layer's schema, creating the schema if it does not exist."""
        name = f"{self.catalog}.{self._schema_name(layer)}"
        if name not in self._created:
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {sql_string_literal(self.folder(layer))}"
            )
            self._created.add(name)
        return name

    def folder(self, layer: str) -> str:
        """Return a layer's storage location."""
        return f"{self._qualified_root}/{self._schema_name(layer)}"

    def table(
        self, layer: str, name: str, partitioning: Partitioning | None = None
    ) -> Table:
        """Return a handle to a table in a layer's schema."""
        return Table(
            self.spark,
            f"{self.schema(layer)}.{name}",
            f"{self.folder(layer)}/{name}",
            partitioning,
        )

    @cached_property
    def _qualified_root(self) -> str:
        return files.qualify_path(self.spark, self.root).rstrip("/")

    def _schema_name(self, layer: str) -> str:
        return f"{self.prefix}_user{self.usernumber}_{layer}"
