"""Column expressions for boolean logic and value mapping."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, create_map, lit, try_element_at


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions, lit(False))


def decode(code: Column | str, mapping: Mapping, default: str | int) -> Column:
    """Look up `code` in `mapping`, returning `default` for null or unmapped codes."""
    if not mapping:
        return lit(default)
    lookup_map = create_map(*(lit(part) for entry in mapping.items() for part in entry))
    return coalesce(try_element_at(lookup_map, code), lit(default))
