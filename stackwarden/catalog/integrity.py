"""Referential integrity audit of the catalog's foreign keys.

The audit scans nearly every row of the catalog, so it encodes columns and tables as integers and
decodes them to names only in the output.
"""

from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, inline, lit, struct, when, zeroifnull

from stackwarden.catalog.model import LINKS, Catalog
from stackwarden.codes import RESOURCE_TABLES, ResourceType
from stackwarden.functions.logic import decode
from stackwarden.operators.frames import union_by_name
from stackwarden.operators.joins import semi_join
from stackwarden.sinks.store import Table

QUARANTINE = Table(
    "quarantine",
    "source_table string, row_key string, column_name string, target_table string, "
    "target_id bigint",
)


class _ForeignKey(NamedTuple):
    """A column that references `target` or, if unset, the table for the row's resource type."""

    table: str
    row_key: str
    column: str
    target: str | None = None


_FOREIGN_KEYS = [
    *(
        _ForeignKey(table, "link_id", column, RESOURCE_TABLES[resource_type])
        for table, link in LINKS.items()
        for column, resource_type in (
            ("parent_id", link.parent),
            ("child_id", link.child),
        )
    ),
    _ForeignKey("item", "item_id", "submitter_id", "eperson"),
    _ForeignKey("item", "item_id", "owning_collection", "collection"),
    _ForeignKey(
        "bitstream", "bitstream_id", "bitstream_format_id", "bitstreamformatregistry"
    ),
    _ForeignKey("handle", "handle", "resource_id"),
    _ForeignKey("metadatavalue", "metadata_value_id", "resource_id"),
    _ForeignKey(
        "metadatavalue",
        "metadata_value_id",
        "metadata_field_id",
        "metadatafieldregistry",
    ),
    _ForeignKey("resourcepolicy", "policy_id", "resource_id"),
    _ForeignKey("resourcepolicy", "policy_id", "epersongroup_id", "epersongroup"),
]

# The id column of each table that a foreign key can reference.
_TARGET_ID_COLUMNS = {
    **{
        table: resource_type.id_column
        for resource_type, table in RESOURCE_TABLES.items()
    },
    "metadatafieldregistry": "metadata_field_id",
    "bitstreamformatregistry": "bitstream_format_id",
}
# References to the site are always valid; references to an unknown resource type never are.
_TARGET_TABLES = [*_TARGET_ID_COLUMNS, "site", "unknown"]
# The id comes first because sorts are fastest with a high-cardinality leading key.
_TARGET_KEY = ["target_id", "target_no"]


def count_references(catalog: Catalog) -> DataFrame:
    """Count the `rows` with null, valid and dangling references for each foreign key.

    Each missing target gets its own row. References are aggregated by target before the join, so a
    target is looked up once per foreign key regardless of how many rows reference it.
    """
    existing_keys = union_by_name(
        catalog[table]
        .select(id_column, lit(_TARGET_TABLES.index(table)))
        .toDF(*_TARGET_KEY)
        for table, id_column in _TARGET_ID_COLUMNS.items()
    )
    is_null = col("target_id").isNull()
    is_dangling = (
        ~is_null
        & col("exists").isNull()
        & (col("target_no") != _TARGET_TABLES.index("site"))
    )
    dangling_key_cols = (
        when(is_dangling, col(column)).alias(column) for column in _TARGET_KEY
    )
    return (
        _unpivot_foreign_keys(catalog)
        .groupBy("pointer_no", *_TARGET_KEY)
        .count()
        .join(existing_keys.withColumn("exists", lit(True)), _TARGET_KEY, "left")
        .groupBy("pointer_no", is_null.alias("is_null"), *dangling_key_cols)
        .agg(F.sum("count").alias("rows"))
    )


def find_dangling_references(
    catalog: Catalog, reference_counts: DataFrame
) -> DataFrame:
    """Return one row per dangling reference, with its source table, column, row key and target."""
    target_table = get(lit(_TARGET_TABLES), "target_no").alias("target_table")
    dangling_refs = semi_join(
        _unpivot_foreign_keys(catalog), reference_counts, _TARGET_KEY
    )
    return dangling_refs.select(
        *_foreign_key_name_columns(), "row_key", target_table, "target_id"
    )


def summarize_integrity(reference_counts: DataFrame) -> DataFrame:
    """Return total, null and dangling row counts per foreign key, including keys of empty tables."""

    def sum_rows_where(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("rows"))))

    fk_indexes = reference_counts.sparkSession.range(
        len(_FOREIGN_KEYS), numPartitions=1
    ).toDF("pointer_no")
    return (
        union_by_name([fk_indexes, reference_counts])
        .groupBy(*_foreign_key_name_columns())
        .agg(
            zeroifnull(F.sum("rows")).alias("total_rows"),
            sum_rows_where(col("is_null")).alias("null_refs"),
            sum_rows_where(col("target_id").isNotNull()).alias("dangling_refs"),
        )
    )


def _unpivot_foreign_keys(catalog: Catalog) -> DataFrame:
    """Unpivot foreign keys to `row_key, pointer_no, target_no, target_id` in one scan per table."""
    unpivoted_dfs = []
    for table, group in groupby(_FOREIGN_KEYS, key=lambda pointer: pointer.table):
        foreign_keys, df = list(group), catalog[table]
        if table in LINKS:
            df = df.select(*LINKS[table].columns).toDF(
                "link_id", "parent_id", "child_id"
            )
        row_key = col(foreign_keys[0].row_key).cast("string").alias("row_key")
        unpivoted_dfs.append(
            df.select(row_key, inline(array(*map(_foreign_key_struct, foreign_keys))))
        )
    return union_by_name(unpivoted_dfs)


def _foreign_key_struct(pointer: _ForeignKey) -> Column:
    if pointer.target:
        target_no = lit(_TARGET_TABLES.index(pointer.target))
    else:
        table_by_type = {**RESOURCE_TABLES, ResourceType.SITE: "site"}
        index_by_type = {
            resource_type: _TARGET_TABLES.index(table)
            for resource_type, table in table_by_type.items()
        }
        target_no = decode(
            "resource_type_id", index_by_type, _TARGET_TABLES.index("unknown")
        )
    return struct(
        lit(_FOREIGN_KEYS.index(pointer)).alias("pointer_no"),
        target_no.alias("target_no"),
        col(pointer.column).alias("target_id"),
    )


def _foreign_key_name_columns() -> list[Column]:
    fk_index = col("pointer_no").cast("int")
    return [
        get(lit([fk.table for fk in _FOREIGN_KEYS]), fk_index).alias("source_table"),
        get(lit([fk.column for fk in _FOREIGN_KEYS]), fk_index).alias("column_name"),
    ]
