"""Extract the main text of web pages using per-host consensus on the content's DOM path.

Scoring a page in isolation is unreliable: comments or a notice may be longer than the article.
Pages on a host share a few templates, so each page votes for the path of its top-scoring container.
Votes are aggregated by host, and a second pass extracts text from the host's consensus paths.
"""

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    greatest,
    lit,
    pmod,
    sort_array,
    struct,
)

from stackwarden.llm.batches import map_slices, to_python_list
from stackwarden.llm.documents import sanitize_text
from stackwarden.llm.html_containers import Container, Page
from stackwarden.llm.url_filter import url_host
from stackwarden.operators.joins import salt_count, with_group_totals
from stackwarden.workspace import materialize, scratch_scope

MIN_VOTES = 3
MIN_VOTE_SHARE = 0.02

_VOTE_SCHEMA = "host string, salt int, path string, text_hash bigint"
_EXTRACTED_SCHEMA = (
    "page_id bigint, url string, text string, path string, by_consensus boolean"
)


def extract_main_text(
    pages: DataFrame, *, min_votes: int = MIN_VOTES, min_share: float = MIN_VOTE_SHARE
) -> DataFrame:
    """Extract each page's article, returning `page_id, url, text, path, by_consensus` per row.

    `text` excludes menus, headers, footers, sidebars, notices, ads, forms and comments, and has its
    whitespace collapsed. It is empty if the page is null or has no article. `path` is the DOM path
    it was extracted from. Pages with no host or no matching consensus path fall back to their own
    top-scoring container. Null and duplicate ids pass through unchanged.

    Spark broadcasts the consensus paths if they are small enough. Otherwise, the salted join on
    host spreads large hosts across all tasks to avoid skew.

    Pages are never truncated. Vote ties are broken by path in descending order. Extra columns are
    ignored, and empty input returns no rows.
    """
    salt = pmod(F.hash("page_id", "url"), lit(salt_count(pages))).alias("salt")
    rows = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        sanitize_text("html"),
        url_host(sanitize_text("url")).alias("host"),
        salt,
    )
    with scratch_scope(pages.sparkSession) as persist_result:
        pages_with_host = rows.where(col("host") != "").select("host", "salt", "html")
        votes = materialize(
            map_slices(pages_with_host, "html", _compute_path_votes, _VOTE_SCHEMA)
        )
        host_paths = select_consensus_paths(votes, min_votes, min_share)
        host_paths = persist_result(
            votes.select("host", "salt").distinct().join(host_paths, "host")
        )
    pages_with_paths = rows.join(host_paths, ["host", "salt"], "left").drop(
        "host", "salt"
    )
    return map_slices(pages_with_paths, "html", _extract_batch, _EXTRACTED_SCHEMA)


def select_consensus_paths(
    votes: DataFrame, min_votes: int, min_share: float
) -> DataFrame:
    """Aggregate `(host, path, text_hash)` votes into `host, paths`, most voted path first.

    A path needs at least `min_votes` votes and `min_share` of its host's total, so a host has at
    most `1 / min_share` paths. Identical texts count once so that boilerplate is not selected.
    """
    vote_counts = (
        votes.dropna(subset="path")
        .groupBy("host", "path")
        .agg(count_distinct("text_hash").alias("votes"))
    )
    with_totals = with_group_totals(
        vote_counts, "host", "path", turnout=(F.sum, "votes")
    )
    threshold = greatest(lit(min_votes), min_share * col("turnout"))
    ranked = sort_array(collect_list(struct("votes", "path")), asc=False)["path"]
    return (
        with_totals.where(col("votes") >= threshold)
        .groupBy("host")
        .agg(ranked.alias("paths"))
    )


def _compute_path_votes(rows: pa.RecordBatch) -> list:
    paths, text_hashes = [], []
    for page in map(Page, to_python_list(rows["html"])):
        best = page.best()
        paths.append(best.path if best.score else None)
        text_hashes.append(xxhash.xxh3_64_intdigest(page.text([best]).encode()) >> 1)
    return [rows["host"], rows["salt"], paths, text_hashes]


def _extract_batch(rows: pa.RecordBatch) -> list:
    texts, paths, by_consensus = [], [], []
    for page, host_paths in zip(
        map(Page, to_python_list(rows["html"])), rows["paths"].to_pylist()
    ):
        consensus_containers = _find_consensus_containers(page, host_paths or [])
        containers = consensus_containers or page.at(page.best().path)
        texts.append(page.text(containers))
        paths.append(containers[0].path)
        by_consensus.append(bool(consensus_containers))
    return [rows["page_id"], rows["url"], texts, paths, by_consensus]


def _find_consensus_containers(page: Page, host_paths: list[str]) -> list[Container]:
    """Return the page's containers at the first matching consensus path.

    A path ending in an unnamed container can match a different template by accident, so it is
    accepted only if it contains text and the page's top-scoring container is not an `<article>`.
    """
    best_is_article = page.best().element.tag == "article"
    for matches in filter(None, map(page.at, host_paths)):
        if matches[0].is_named or (
            any(c.score for c in matches) and not best_is_article
        ):
            return matches
    return []
