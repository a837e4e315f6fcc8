"""Column expressions for writing CSV in PostgreSQL's export dialect.

Spark's CSV writer cannot force-quote selected columns while leaving nulls unquoted, which is how
this dialect distinguishes null from an empty string.
"""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, concat_ws, ifnull, lit, replace, when
from pyspark.sql.types import BooleanType, NumericType, StructField, StructType

from stackwarden.functions.logic import any_of


def escape_csv_text(text: Column) -> Column:
    """Escape a CSV field, quoting it if it is empty or contains a comma, quote or line break."""
    needs_quotes = (text == "") | any_of(map(text.contains, ',"\r\n'))
    return when(needs_quotes, _quote(text)).otherwise(text)


def csv_record(schema: StructType, force_quote: Collection[str] = ()) -> Column:
    """Format the `schema` columns as a CSV record with no trailing newline. Nulls are unquoted."""
    if unknown_columns := set(force_quote) - set(schema.names):
        raise ValueError(
            f"Cannot quote columns that the report lacks: {sorted(unknown_columns)}"
        )
    fields = (_format_field(column, column.name in force_quote) for column in schema)
    return concat_ws(",", *(ifnull(field, lit("")) for field in fields))


def _format_field(column: StructField, force_quote: bool) -> Column:
    value = col(column.name)
    is_boolean = isinstance(column.dataType, BooleanType)
    text = when(value, "t").when(~value, "f") if is_boolean else value.cast("string")
    if force_quote:
        return _quote(text)
    return (
        text
        if is_boolean or isinstance(column.dataType, NumericType)
        else escape_csv_text(text)
    )


def _quote(text: Column) -> Column:
    return concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
