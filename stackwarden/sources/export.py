"""Reader for the catalog export: six tables exported as is, and 14 packed into three."""

from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, format_string, lit, struct, to_json

from stackwarden.catalog.model import LINKS, NAMED_TYPES, PLAIN_TABLES, Catalog
from stackwarden.codes import RESOURCE_TABLES
from stackwarden.operators.frames import union_by_name
from stackwarden.sources.tables import read_table

# Maps each packed table to its discriminator column and that column's allowed values.
_PACKED_TABLES = {
    "named_resource": ("resource_type_id", [kind.value for kind in NAMED_TYPES]),
    "catalog_link": ("link_table", list(LINKS)),
    "registry_entry": ("kind", ["field", "format"]),
}

_NAMED_TABLES = {RESOURCE_TABLES[kind]: kind for kind in NAMED_TYPES}


class ExportedCatalog(Catalog):
    """An export exposed as the catalog's 20 tables, using filters pushed down to the scan.

    The first access to a table validates all its files and raises `SchemaError` on a mismatch.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        super().__init__(self._unpack)
        self._exported = cache(partial(read_table, spark, data_dir))

    @cached_property
    def fields(self) -> DataFrame:
        """The registered metadata fields, already joined to their schemas in the export."""
        return self._entries("field").select(
            col("entry_id").alias("metadata_field_id"),
            "short_id",
            "element",
            "qualifier",
        )

    @cached_property
    def named_resources(self) -> DataFrame:
        """The resources with a legacy name, which the export stores in a single table."""
        return self._exported("named_resource")

    def rejected_rows(self) -> DataFrame:
        """Return packed rows that map to none of the 20 tables, as JSON with a rejection reason."""
        return union_by_name(
            self._exported(name)
            .where(col(column).isNull() | ~col(column).isin(allowed_values))
            .select(
                lit(name).alias("packed_table"),
                format_string(f"unknown {column}: %s", column).alias("reason"),
                to_json(struct("*")).alias("row_json"),
            )
            for name, (column, allowed_values) in _PACKED_TABLES.items()
        )

    def _unpack(self, name: str) -> DataFrame:
        if name in PLAIN_TABLES:
            return self._exported(name)
        if name in LINKS:
            links = self._exported("catalog_link").where(col("link_table") == name)
            return links.select("link_id", "parent_id", "child_id").toDF(
                *LINKS[name].columns
            )
        if name in _NAMED_TABLES:
            resource_type = _NAMED_TABLES[name]
            resources = self.named_resources.where(
                col("resource_type_id") == resource_type
            )
            return resources.select(
                col("resource_id").alias(resource_type.id_column), "name"
            )
        return self._registries[name]

    @cached_property
    def _registries(self) -> dict[str, DataFrame]:
        formats = self._entries("format").withColumnRenamed(
            "entry_id", "bitstream_format_id"
        )
        # The export omits schema IDs, so use each schema's minimum field ID as a surrogate key.
        schemas = (
            self.fields.dropna(subset="short_id")
            .groupBy("short_id")
            .agg(F.min("metadata_field_id").alias("metadata_schema_id"))
        )
        return {
            "metadataschemaregistry": schemas.select("metadata_schema_id", "short_id"),
            "metadatafieldregistry": self.fields.join(
                schemas, "short_id", "left"
            ).select("metadata_field_id", "metadata_schema_id", "element", "qualifier"),
            "bitstreamformatregistry": formats.select(
                "bitstream_format_id",
                "short_description",
                "mimetype",
                "support_level",
                "internal",
            ),
            "fileextension": formats.select(
                "bitstream_format_id", explode("extensions").alias("extension")
            ),
        }

    def _entries(self, kind: str) -> DataFrame:
        return self._exported("registry_entry").where(col("kind") == kind)
