"""Track the software versions declared in the generator meta tags of fetched pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, posexplode, regexp_extract_all

from stackwarden.functions.text import regexp_extract_or_null
from stackwarden.hosts.checks import filter_by_tool
from stackwarden.operators.frames import union_by_name
from stackwarden.operators.joins import semi_join
from stackwarden.operators.ordered import collapse_runs
from stackwarden.sinks.store import Store, Table

OBSERVATIONS = Table(
    "sightings", "check_id bigint, url string, ts timestamp_ntz, version string"
)
HISTORY = Table(
    "history",
    "url string, period_no int, version string, valid_from timestamp_ntz, "
    "valid_to timestamp_ntz, sightings bigint",
    key=("url",),
)

_GENERATOR_TAG = '<meta *name="Generator"([^>]*+)>'


def extract_generator_versions(checks: DataFrame) -> DataFrame:
    """Return one row per generator tag in each fetched page, with its declared version."""
    return (
        filter_by_tool(checks, "page")
        .select(
            "check_id",
            "url",
            "ts",
            posexplode(_extract_generator_tags()).alias("place", "tag"),
        )
        .withColumns(
            {"tag_no": col("place") + 1, "version": _extract_version(col("tag"))}
        )
        .drop("place", "tag")
        .distinct()
    )


def build_version_periods(observations: DataFrame) -> DataFrame:
    """Build SCD Type 2 history per URL. Every version change, even a rollback, starts a period."""
    return collapse_runs(observations, ["url"], ["ts", "check_id"], "version").select(
        "url",
        col("run_no").cast("int").alias("period_no"),
        "version",
        col("first.ts").alias("valid_from"),
        col("next.ts").alias("valid_to"),
        col("length").alias("sightings"),
    )


def merge_version_history(checks: DataFrame, store_dir: str) -> DataFrame:
    """Merge a batch of checks into the history in `store_dir` (created if needed) and return it.

    Late-arriving data can split a stored period, so observations are persisted too, and periods are
    recomputed for every URL with a new observation. Batches may overlap and arrive out of order.
    """
    observations = (
        filter_by_tool(checks, "page")
        .select(
            "check_id",
            "url",
            "ts",
            _extract_version(get(_extract_generator_tags(), 0)).alias("version"),
        )
        .where(col("url").isNotNull() & (col("version") != ""))
        .distinct()
    )
    store = Store(checks.sparkSession, store_dir, [OBSERVATIONS, HISTORY])
    with store.update() as update:
        existing = update.read(OBSERVATIONS)
        inserted = update.write(
            OBSERVATIONS, observations.join(existing, "check_id", "left_anti")
        )
        update.write(
            HISTORY,
            build_version_periods(
                union_by_name([inserted, semi_join(existing, inserted, "url")])
            ),
        )
    return store.current().read(HISTORY)


def _extract_generator_tags() -> Column:
    """Extract the text after the name attribute from each of a page's generator tags."""
    return regexp_extract_all("stdout_text", lit(_GENERATOR_TAG), 1)


def _extract_version(tag: Column) -> Column:
    return regexp_extract_or_null(tag, '"([^"]*)"')
