"""Exactly-once ingestion of log rows, tolerating duplicate and late-arriving data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stackwarden.logs.lines import LINE_KEY
from stackwarden.operators.reach import AffectedKeys
from stackwarden.sinks.store import Table, Update
from stackwarden.workspace import materialize


def append_new_rows(transaction: Update, table: Table, df: DataFrame) -> DataFrame:
    """Append and return the distinct rows of `df` whose line key is not already in `table`.

    Duplicates come from the same log file as the original, so only the files in `df` are checked.
    Rotated files are named by date, which lets Parquet statistics skip most of the history.
    """
    incoming = df.distinct()
    if not transaction.folders:
        return transaction.write(table, incoming)
    incoming = materialize(incoming)
    min_file_name, max_file_name = incoming.agg(
        F.min("file_name"), F.max("file_name")
    ).first()
    existing = transaction.read(table, AffectedKeys(incoming, "host", "file_name"))
    existing = existing.where(col("file_name").between(min_file_name, max_file_name))
    return transaction.write(
        table, incoming.join(existing, list(LINE_KEY), "left_anti")
    )
