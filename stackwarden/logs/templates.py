"""Log template mining.

Obvious variables such as timestamps, numbers, addresses and paths are masked first, which reduces
the lines to far fewer shapes (distinct masked lines). The remaining variables are inferred: a token
position is variable if otherwise identical shapes have many different tokens there, or one of them
has a masked value there. This only needs counts per context, so it avoids pairwise comparison.
Lines truncated at either end are detected by sorting: a prefix sorts directly before the strings
that start with it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    datediff,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    reverse,
    rtrim,
    sha1,
    struct,
    to_date,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from stackwarden.functions.logic import any_of
from stackwarden.functions.times import CONTAINER_TIME, application_time, container_time
from stackwarden.logs import lines as log_lines
from stackwarden.logs import servers
from stackwarden.logs.activity import is_activity
from stackwarden.logs.lifecycle import lifecycle_action
from stackwarden.logs.lines import (
    LOG_NAMES,
    LOG_ORDER,
    LINE_KEY,
    LogNames,
    dealing_lines,
    is_log_kind,
)
from stackwarden.operators.frames import union_by_name
from stackwarden.operators.graphs import follow_successors
from stackwarden.operators.joins import skew_join
from stackwarden.operators.ordered import nearest_values
from stackwarden.workspace import materialize, settings

WILDCARD = "<*>"

_SEPARATORS = r"\s:,;=()"
_WORD_CHAR = f"[^{_SEPARATORS}]"
_LEADING_TIMESTAMP = rf"^(?: ?[\d:,-][\d:, -]*\d|{CONTAINER_TIME})"
_NAMED_VALUE = r'=(?:"[^"]*+"?|[^\s:,;()]*+)'
_ADDRESS_OR_PATH = (
    rf"(?<!{_WORD_CHAR})(?=[^{_SEPARATORS}@/]*+[@/]{_WORD_CHAR}){_WORD_CHAR}+"
)
_NUMBER = r"\b[0-9a-fA-F]{8,}+\b|\d[\d.]*\d|\d"


def discover_templates(
    lines: DataFrame,
    min_variants: int,
    rare_share: float,
    new_days: int,
    names: LogNames = LOG_NAMES,
) -> DataFrame:
    """Return one row per log kind and template, with usage statistics and its first line's key.

    A token position becomes a wildcard once it has `min_variants` distinct values. A rarer shape
    that is a prefix or suffix of one with at least `min_variants` lines counts toward that shape's
    template, as `cut_lines`. `missed_lines` counts the other lines that match no known pattern.
    A template `is_rare` below `rare_share` of its log kind's lines, and `is_new` if it first
    appears in that kind's last `new_days` days. It `needs_review` if it is rare or new and has
    missed lines.
    """
    spark = lines.sparkSession
    with dealing_lines(lines) as num_partitions, settings(
        spark, {"spark.sql.shuffle.partitions": num_partitions}
    ):
        shapes = materialize(_aggregate_masked_lines(lines, names, num_partitions))
    shapes = materialize(
        shapes.join(_find_truncated_shapes(shapes, min_variants), "shape_id", "left")
    )
    is_truncated = col("parent_id").isNotNull()
    complete = shapes.where(~is_truncated)
    inferred = complete.join(
        _find_variable_positions(complete, min_variants), "shape_id", "left"
    )
    template_tokens = transform(
        _tokens(),
        lambda token, pos: when(array_contains("places", pos), WILDCARD).otherwise(
            token
        ),
    )
    inferred = materialize(
        inferred.withColumn("template", concat_ws("", template_tokens))
    )
    parents = inferred.select(col("shape_id").alias("parent_id"), "template")
    truncated = skew_join(shapes.where(is_truncated), parents, "parent_id").select(
        "log_kind", "template", "lines", col("lines").alias("cut_lines")
    )
    templates = materialize(
        union_by_name([inferred, truncated])
        .groupBy("log_kind", "template")
        .agg(*_usage_aggregates(), zeroifnull(F.sum("cut_lines")).alias("cut_lines"))
    )
    kind_stats = templates.groupBy("log_kind").agg(
        F.sum("lines").alias("kind_lines"), F.max("last_day").alias("kind_last_day")
    )
    is_rare = col("lines") < col("kind_lines") * rare_share
    is_new = (datediff("kind_last_day", "first_day") < new_days).eqNullSafe(True)
    is_searched = col("missed_lines") == 0
    return skew_join(templates, kind_stats, "log_kind").select(
        *templates.drop("first_place").columns,
        *(col("first_place")[col_name].alias(col_name) for col_name in LINE_KEY),
        is_rare.alias("is_rare"),
        is_new.alias("is_new"),
        is_searched.alias("is_searched"),
        ((is_rare | is_new) & ~is_searched).alias("needs_review"),
    )


def _aggregate_masked_lines(
    lines: DataFrame, names: LogNames, num_partitions: int
) -> DataFrame:
    """Aggregate usage per shape. Cheap masks run on every line; the rest run once per shape."""
    file_date = regexp_substr("file_name", lit(r"[1-9]\d{3}-\d\d-\d\d")).try_cast(
        "date"
    )
    line_date = to_date(coalesce(application_time("line"), container_time("line")))
    timestamp_masked = regexp_replace(rtrim("line"), _LEADING_TIMESTAMP, WILDCARD)
    masked = lines.select(
        *LINE_KEY,
        regexp_replace(timestamp_masked, _NAMED_VALUE, f"={WILDCARD}").alias("shape"),
        coalesce(line_date, file_date).alias("first_day"),
        (~_matches_known_pattern(names)).cast("int").alias("missed_lines"),
    )
    # Nearly every line is distinct, so each deduplication task holds its whole partition in memory.
    return (
        masked.repartition(num_partitions, *LINE_KEY)
        .distinct()
        .withColumns({"lines": lit(1), "last_day": col("first_day")})
        .withColumn("first_place", struct(*LOG_ORDER))
        .groupBy(
            regexp_replace("file_name", r"(?s)[.-]\d.*", "").alias("log_kind"), "shape"
        )
        .agg(*_usage_aggregates())
        .withColumn(
            "shape", regexp_replace("shape", f"{_ADDRESS_OR_PATH}|{_NUMBER}", WILDCARD)
        )
        .groupBy("log_kind", "shape")
        .agg(*_usage_aggregates())
        .withColumn("shape_id", unhex(sha1(to_json(array("log_kind", "shape")))))
    )


def _find_truncated_shapes(shapes: DataFrame, factor: int) -> DataFrame:
    """Return `shape_id, parent_id` for shapes that are a prefix or suffix of a more frequent one.

    The parent needs at least `factor` lines, or `factor` times the shape's line count if the shape
    also has that many. The token at the truncation point may be part of a value that is masked in
    the parent, so both its literal and masked forms are tried.
    """
    shape = col("shape")
    sides = {"start": (shape, WILDCARD), "end": (reverse(shape), WILDCARD[::-1])}
    last_word_pattern = rf"(?<=[{_SEPARATORS}]){_WORD_CHAR}++\z"
    parent_struct = struct("text", "shape_id", "lines")
    candidates = []
    for side, (text, wildcard) in sides.items():
        base = shapes.select("log_kind", "shape_id", "lines", text.alias("text"))
        base = base.withColumn("end", lit(side))
        candidates.append(
            base.withColumn("parent", when(col("lines") >= factor, parent_struct))
        )
        candidates.append(
            base.withColumn("text", regexp_replace("text", last_word_pattern, wildcard))
        )
    with_next_parent = nearest_values(
        union_by_name(candidates),
        ["log_kind", "end"],
        ["text", "lines", "shape_id"],
        "parent",
        after="next",
    )
    is_prefix = col("next.text").startswith(col("text"))
    is_rarer = (col("lines") < factor) | (factor * col("lines") <= col("next.lines"))
    edges = (
        with_next_parent.where(is_prefix & is_rarer)
        .groupBy(col("shape_id").alias("node"))
        .agg(
            F.max(struct("next.lines", "next.shape_id"))["shape_id"].alias("successor")
        )
    )
    return (
        follow_successors(edges)
        .select("node", "terminal")
        .toDF("shape_id", "parent_id")
    )


def _find_variable_positions(shapes: DataFrame, min_variants: int) -> DataFrame:
    """Return `shape_id, places`, where `places` lists the shape's variable token positions."""
    # XOR lets each token be removed from its shape's hash in one step, leaving its context's hash.
    shape_hash = aggregate(
        transform(_tokens(), lambda token, pos: xxhash64(pos, token)),
        xxhash64("log_kind"),
        lambda acc, token_hash: acc.bitwiseXOR(token_hash),
    )
    context_hash = col("whole").bitwiseXOR(xxhash64("place", "token"))
    words = (
        shapes.withColumn("whole", shape_hash)
        .select("shape_id", "whole", posexplode(_tokens()).alias("place", "token"))
        .where(col("token").rlike(f"^{_WORD_CHAR}"))
        .select(
            "shape_id",
            "place",
            "token",
            xxhash64(context_hash, "place").alias("context"),
        )
    )
    variant_count = count("*")
    is_masked = bool_or(col("token") == WILDCARD)
    is_variable = (variant_count >= min_variants) | (is_masked & (variant_count > 1))
    variable_contexts = (
        words.groupBy("context").agg(is_variable.alias("varies")).where("varies")
    )
    # The size of each collected list is bounded by the number of words in one line.
    return (
        skew_join(words, variable_contexts, "context", "left_semi")
        .groupBy("shape_id")
        .agg(collect_list("place").alias("places"))
    )


def _tokens() -> Column:
    return regexp_extract_all("shape", lit(f"{_WORD_CHAR}+|[{_SEPARATORS}]+"), 0)


def _usage_aggregates() -> list[Column]:
    return [
        F.sum("lines").alias("lines"),
        F.sum("missed_lines").alias("missed_lines"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.min("first_place").alias("first_place"),
    ]


def _matches_known_pattern(names: LogNames) -> Column:
    """Check whether `line` matches one of the library's built-in patterns for its log kind."""
    predicates = {
        log_lines.APPLICATION_LOG: is_activity() | lifecycle_action().isNotNull(),
        log_lines.HANDLE_LOG: servers.is_handle_startup(),
        log_lines.CONTAINER_LOG: servers.is_container_startup()
        | servers.mentions_permission(),
        log_lines.RENDERER_LOG: servers.mentions_permission(),
    }
    return any_of(
        is_log_kind(names, kind) & predicate for kind, predicate in predicates.items()
    )
