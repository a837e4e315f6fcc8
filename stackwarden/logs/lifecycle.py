"""Typed events from the application log lines that report changes to files and bundles."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, substring_index, when

from stackwarden.functions.text import (
    matches,
    parse_unsigned_bigint,
    prevent_backtracking,
)
from stackwarden.functions.times import application_time
from stackwarden.logs.lines import LINE_KEY
from stackwarden.operators.frames import with_computed
from stackwarden.sinks.store import Table

EVENTS = Table(
    "events",
    "host string, file_name string, line_no bigint, ts timestamp_ntz, action string, "
    "bitstream_id bigint, bundle_id bigint, item_id bigint, line string",
    cluster_by=("file_name",),
)


class _ActionPattern(NamedTuple):
    """Log format of an action: its lines end with `pattern` followed by the `subject` id.

    `parent` names the id of the subject's parent bundle or item, which the line also contains.
    """

    pattern: str
    subject: str
    parent: str | None = None

    def fits(self, line: Column) -> Column:
        """Check whether the line matches this action, prefiltering on the literal prefix."""
        literal_prefix = self.pattern.partition(".*")[0]
        full_pattern = prevent_backtracking(rf"{self.pattern}[0-9]+\z")
        return line.contains(literal_prefix) & matches(line, full_pattern)


# Application log patterns for each action. The first match takes precedence.
_ACTION_PATTERNS = {
    "remove_bitstream": _ActionPattern(
        ":remove_bitstream:bundle_id=.*,bitstream_id=", "bitstream_id", "bundle_id"
    ),
    "update_bitstream": _ActionPattern(
        ":update_bitstream:bitstream_id=", "bitstream_id"
    ),
    "delete_bitstream": _ActionPattern(
        ":delete_bitstream:bitstream_id=", "bitstream_id"
    ),
    "set_logo": _ActionPattern(":set_logo:.*bitstream_id=", "bitstream_id"),
    "link": _ActionPattern(
        ":bundle_id=.*[,:]bitstream_id=", "bitstream_id", "bundle_id"
    ),
    "add_bundle": _ActionPattern(
        ":add_bundle:item_id=.*bundle_id=", "bundle_id", "item_id"
    ),
    "remove_bundle": _ActionPattern(
        ":remove_bundle:item_id=.*bundle_id=", "bundle_id", "item_id"
    ),
}

_ID_COLUMNS = ("bitstream_id", "bundle_id", "item_id")


def lifecycle_action() -> Column:
    """Return the action that a line reports, or null."""
    line = col("line")
    action_cases = (
        when(action.fits(line), name) for name, action in _ACTION_PATTERNS.items()
    )
    # Checking the suffix rules out most lines without scanning them in full.
    suffix = substring_index(line, "=", -2)
    ends_with_id = suffix.contains("bitstream_id=") | suffix.contains("bundle_id=")
    return when(ends_with_id, coalesce(*action_cases))


def lifecycle_events(lines: DataFrame) -> DataFrame:
    """One event per line that reports an action and whose ids are all whole numbers.

    Copies of a line give copies of its event; use `distinct` wherever events are counted.
    """
    line = col("line")
    subject = col("subject")
    parent = col("parent")
    raw_parent_id = coalesce(
        *(
            when(_action_has_id("parent", name), _text_after(line, f"{name}="))
            for name in _ID_COLUMNS
        )
    )
    action_lines = with_computed(lines, action=lifecycle_action()).where(
        col("action").isNotNull()
    )
    events = with_computed(
        action_lines,
        subject=parse_unsigned_bigint(_text_after(line, "=")),
        parent=parse_unsigned_bigint(raw_parent_id),
    )
    valid_events = events.where(
        subject.isNotNull() & (parent.isNotNull() | _action_has_id("parent", None))
    )
    id_cols = (
        when(_action_has_id("subject", name), subject)
        .when(_action_has_id("parent", name), parent)
        .alias(name)
        for name in _ID_COLUMNS
    )
    return valid_events.select(
        *LINE_KEY, application_time(line).alias("ts"), "action", *id_cols, line
    )


def _action_has_id(role: str, id_name: str | None) -> Column:
    """Check whether the row's action has `id_name` in the given role ('subject' or 'parent')."""
    names = [
        name
        for name, action in _ACTION_PATTERNS.items()
        if getattr(action, role) == id_name
    ]
    return col("action").isin(names)


def _text_after(line: Column, marker: str) -> Column:
    """Extract the text after the last `marker`, up to the next comma."""
    return substring_index(substring_index(line, marker, -1), ",", 1)
