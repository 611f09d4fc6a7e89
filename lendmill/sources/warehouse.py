"""The warehouse: one folder per layer under a common root, optionally registered in the Spark catalog."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lendmill.files import FileSystemClient, Journal
from lendmill.functions.columns import quote_identifier
from lendmill.runtime import new_scratch_path
from lendmill.serving import masking
from lendmill.sources.tables import PartitionLayout, Table

BRONZE = "bronze"
INTERMEDIATE = "intermediate"
SILVER = "silver"
GOLD = "gold"
ML = "ml"
LAYERS = (BRONZE, INTERMEDIATE, SILVER, GOLD, ML)

# Session config key. When set, even to an empty string, each layer is registered as the schema `<prefix><layer>`
# and each published table as a view in it, so that analysts can run `SELECT * FROM gold.kpi_fraud_incidence`.
CATALOG_PREFIX_KEY = "spark.lendmill.catalogPrefix"


@dataclass(frozen=True)
class Warehouse:
    """Manages the tables stored at `<root>/<layer>/<name>`.

    A scratch warehouse ignores the session's `CATALOG_PREFIX_KEY` setting and is registered in the catalog
    only if its own `catalog_prefix` is set.
    """

    spark: SparkSession
    root: str
    is_scratch: bool = False
    catalog_prefix: str | None = None

    @classmethod
    def open(cls, spark: SparkSession, root: str | None = None) -> Warehouse:
        """Open the warehouse at `root`, or a new one in the application's scratch space if `root` is omitted."""
        return (
            cls(spark, root)
            if root
            else cls(spark, new_scratch_path(spark, "warehouse"), is_scratch=True)
        )

    def has_layer(self, layer: str) -> bool:
        return FileSystemClient(self.spark).exists(f"{self.root}/{layer}")

    def create_schema(self, layer: str) -> None:
        """Create a layer's folder and catalog schema if they do not exist."""
        FileSystemClient(self.spark).make_folder(f"{self.root}/{layer}")
        if schema := self.catalog_schema(layer):
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")

    def table(
        self, layer: str, name: str, layout: PartitionLayout | None = None
    ) -> Table:
        return Table(self.spark, f"{self.root}/{layer}/{name}", layout)

    def tables(self, layer: str) -> list[Table]:
        """List the tables that exist in a layer."""
        candidates = (
            self.table(layer, name)
            for name in FileSystemClient(self.spark).names(f"{self.root}/{layer}")
        )
        return [table for table in candidates if table.exists()]

    def read(self, layer: str, name: str) -> DataFrame:
        return self.table(layer, name).read()

    def progress_folder(self, job_name: str) -> str:
        """Return the checkpoint location of a restartable job."""
        return f"{self.root}/_progress/{job_name}"

    def publish(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df`, refresh its catalog view and return the stored result."""
        stored_df = self.table(layer, name).replace(df)
        self.expose(layer, name)
        return stored_df

    def rewrite(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Like `publish`, but for reformatting or reordering a table's existing records; see `Table.rewrite`."""
        stored_df = self.table(layer, name).rewrite(df)
        self.expose(layer, name)
        return stored_df

    def expose(self, layer: str, name: str) -> None:
        """Point the table's catalog view at its current files, if catalog registration is enabled.

        The view masks tax and identity numbers in any table that contains them.
        """
        if self.catalog_schema(layer) is None:
            return
        self.create_schema(layer)
        table = self.table(layer, name)
        dtypes = dict(table.read().dtypes)
        if folders := table.live_folders():
            path_glob = quote_identifier(table.path + "/{" + ",".join(folders) + "}")
            query = f"SELECT * FROM parquet.{path_glob} WITH ('mergeSchema' = '{layer == BRONZE}')"
        else:
            nulls = ", ".join(
                f"CAST(NULL AS {dtype}) AS {quote_identifier(column)}"
                for column, dtype in dtypes.items()
            )
            query = f"SELECT {nulls} WHERE false"
        if masking.MASKS.keys() & dtypes.keys():
            self._expose_masks()
            query = masking.build_masked_query(
                query, list(dtypes), self.catalog_schema(SILVER)
            )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.catalog_name(layer, name)} AS {query}"
        )

    def authorised_readers(self) -> list[str]:
        """List the users who can see unmasked tax and identity numbers in the catalog. Empty by default."""
        return self._readers().last() or []

    def authorise(self, readers: Sequence[str]) -> None:
        """Replace the `authorised_readers`. Takes effect immediately for all views and sessions."""
        self._readers().add(list(readers))
        if self.catalog_schema(SILVER):
            self._expose_masks()

    def catalog_schema(self, layer: str) -> str | None:
        """Return the layer's quoted schema name, or None if catalog registration is disabled."""
        prefix = self.catalog_prefix
        if prefix is None and not self.is_scratch:
            prefix = self.spark.conf.get(CATALOG_PREFIX_KEY, None)
        return None if prefix is None else quote_identifier(prefix + layer)

    def catalog_name(self, layer: str, name: str) -> str:
        return f"{self.catalog_schema(layer)}.{quote_identifier(name)}"

    def _readers(self) -> Journal:
        return Journal(self.spark, f"{self.root}/_access/{masking.READER_GROUP}")

    def _expose_masks(self) -> None:
        self.create_schema(SILVER)
        masking.register_catalog_masks(
            self.spark, self.catalog_schema(SILVER), self.authorised_readers()
        )
