"""User activity in the application logs: logins, failed logins, registrations, deposit logins.

Extraction is a single stateless scan with no shuffle, so it supports both batch and streaming.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    inline,
    left,
    length,
    lit,
    rtrim,
    struct,
    substring,
    substring_index,
    when,
)

from stackwarden.functions.logic import any_of
from stackwarden.functions.text import (
    regexp_extract_or_null,
    trim_and_lower,
    is_not_blank,
    matches,
    prevent_backtracking,
)
from stackwarden.functions.times import application_time
from stackwarden.logs.lines import LINE_KEY


class _EventPattern(NamedTuple):
    """Regexes that match an event kind's lines (`selects`) and capture the username (`user`).

    `marker` is a literal substring of every matching line, used to skip the regexes on most lines.
    """

    marker: str
    selects: str
    user: str


# Application log patterns for each event kind.
_EVENT_PATTERNS = {
    "login": _EventPattern(
        ":login:",
        r"(AuthenticationUtil|PasswordServlet).*:login:",
        r"^.{19}.* @ (.*):session_id=",
    ),
    "failed_login": _EventPattern(
        ":failed_login:", r":failed_login:", r"^.{19}.*:email=([^,]*)"
    ),
    "autoregister": _EventPattern(
        ":autoregister:", r":autoregister:", r"^.{19}.*:netid=(.*)\z"
    ),
    "sword_login": _EventPattern(
        "SWORDService",
        r"SWORDService.*Authenticated user:",
        r"^.{19}.*Authenticated user: (.*); *\z",
    ),
}

EVENT_KINDS = tuple(_EVENT_PATTERNS)
LOGIN_KINDS = ("login", "sword_login")


def is_activity(kinds: Sequence[str] = EVENT_KINDS) -> Column:
    """Check whether the line matches any of `kinds`. Raises `ValueError` for an unknown kind."""
    if not kinds or set(kinds) - set(EVENT_KINDS):
        raise ValueError(
            f"Expected kinds of activity among {list(EVENT_KINDS)}, got {list(kinds)}"
        )
    line = col("line")
    return any_of(
        line.contains(pattern.marker)
        & matches(line, prevent_backtracking(pattern.selects))
        for pattern in map(_EVENT_PATTERNS.get, kinds)
    )


def acting_user() -> Column:
    """Extract the user on whose behalf an application log line was written, or null."""
    # Strip the text after the last ':session_id=', where each ' @ ' would cause a wasted regex
    # scan to the end of the line.
    suffix = substring_index("line", ":session_id=", -1)
    return regexp_extract_or_null(
        left("line", length("line") - length(suffix)), _EVENT_PATTERNS["login"].user
    )


def activity_events(lines: DataFrame, kinds: Sequence[str] = EVENT_KINDS) -> DataFrame:
    """Return one row per line and matching event kind, with `ts`, `event` and `username`.

    A matching line with no parsable username is kept with `parsed` false. Duplicates are kept too.
    """
    matched_lines = lines.where(is_activity(kinds))
    event_structs = array(
        *(when(is_activity([k]), _event_struct(k)) for k in dict.fromkeys(kinds))
    )
    events = matched_lines.select(*LINE_KEY, "line", inline(event_structs)).where(
        col("event").isNotNull()
    )
    is_parsed = col("username").isNotNull().alias("parsed")
    return events.select(*LINE_KEY, "ts", "event", "username", is_parsed, "line")


def activity_report(lines: DataFrame, kinds: Sequence[str] = EVENT_KINDS) -> DataFrame:
    """Format each event as a `report_line`: 'time kind user', or the raw line if it has no user."""
    summary = concat_ws(" ", substring("line", 1, 19), "event", "username")
    report_line = when(col("parsed"), summary).otherwise(col("line"))
    return activity_events(lines, kinds).select(
        *LINE_KEY, "event", report_line.alias("report_line")
    )


def account_events(lines: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Return events with a valid `ts` and a username, trimmed and lowercased as `account`."""
    return (
        activity_events(lines, kinds)
        .where(col("ts").isNotNull() & is_not_blank("username"))
        .select(*LINE_KEY, "ts", "event", trim_and_lower("username").alias("account"))
    )


def _extract_username(kind: str) -> Column:
    if kind == "login":
        return acting_user()
    username = regexp_extract_or_null("line", _EVENT_PATTERNS[kind].user)
    # Check for the trailing ';' first: without it, the regex rescans from every user mention.
    return (
        when(rtrim("line").endswith(";"), username)
        if kind == "sword_login"
        else username
    )


def _event_struct(kind: str) -> Column:
    ts = application_time("line")
    return struct(
        ts.alias("ts"),
        lit(kind).alias("event"),
        _extract_username(kind).alias("username"),
    )
