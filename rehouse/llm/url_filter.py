"""Check captured URLs against a blocklist as of their fetch time, using only DataFrame operations.

The blocklist is a timestamped change log. Each entry applies until the next entry for its pattern, which defines a
validity interval. The as-of join sorts intervals and captures together by pattern and time, splits them into evenly
sized partitions, and forward-fills the latest interval onto each capture. A capture therefore matches one interval per
pattern, and frequently fetched hosts or frequently updated patterns do not cause data skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rehouse.llm.frames import settle
from rehouse.operators.joins import lookup_join
from rehouse.operators.keys import keep_last
from rehouse.operators.ordering import forward_fill, with_previous

# In increasing order of precedence for entries with the same timestamp.
ACTIONS = ("remove", "allow", "block")
# Matches an optional scheme and userinfo, the host, an optional port, and the path.
URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)(?::\d*)?([^?#\s]*)"
END_OF_TIME = "9999-12-30"


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert blocklist entries (``pattern``, ``action``, ``category``, ``effective_at``) to validity intervals.

    A block or allow entry is valid from its timestamp (``valid_from``) until the next entry for the same pattern
    (``valid_to``, null if there is none); ``remove`` only closes the previous interval. Timestamp ties are broken by
    action (block, then allow, then remove) and then by the greatest category. Duplicate entries are dropped, as are
    entries without a host, a timestamp or a known action.
    """
    labels, segments = _split_url(F.col("pattern"))
    changes = entries.where(F.size(labels) > 0).select(
        F.concat_ws("/", F.array_join(labels, "."), segments).alias("pattern"),
        F.lower("action").alias("action"),
        F.col("category").cast("string").alias("category"),
        F.col("effective_at").alias("valid_from"),
        F.array_position(F.lit(list(ACTIONS)), F.lower("action")).alias("precedence"),
    )
    max_ts = _end_of_time(changes)
    changes = changes.where((F.col("precedence") > 0) & (F.col("valid_from") < max_ts))
    changes = settle(
        keep_last(changes, ["pattern", "valid_from"], ["precedence", "category"]).drop(
            "precedence"
        )
    )
    sentinels = changes.select("pattern", max_ts.alias("valid_from")).distinct()
    lagged = with_previous(
        changes.unionByName(sentinels, allowMissingColumns=True),
        ["pattern"],
        "valid_from",
    )
    return lagged.select(
        "previous.*", F.nullif("valid_from", max_ts).alias("valid_to")
    ).where("action != 'remove'")


def flag_blocked_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``blocked`` and the best-matching entry's ``pattern``, ``category`` and ``valid_from`` to each capture.

    Captures need a ``url`` and a ``fetched_at`` of the same type as the entry timestamps. A pattern is a host with an
    optional path, and also matches subdomains and subpaths. Hosts are case-insensitive and paths are compared exactly.
    The most specific entry valid at fetch time takes precedence: the longest host, then the longest path.

    A capture with no matching entry, a null URL or no host is not blocked and gets null entry columns. A capture with
    no timestamp is checked against the final blocklist state. URLs may be any length, and duplicate rows are preserved.
    """
    intervals = settle(build_validity_intervals(entries))
    as_of_ts = F.coalesce("fetched_at", _end_of_time(intervals))
    keyed = captures.select(F.col("url").cast("string"), as_of_ts, F.struct("*")).toDF(
        "url", "moment", "row"
    )

    max_depths = intervals.agg(
        *(
            F.coalesce(F.max(F.size(part)), F.lit(0))
            for part in _split_url(F.col("pattern"))
        )
    ).first()
    candidates = settle(
        _generate_candidate_patterns(
            keyed.select("url", "moment").distinct(), *max_depths
        )
    )
    matches = _as_of_join(
        lookup_join(
            candidates, intervals.select("pattern").distinct(), "pattern", "left_semi"
        ),
        intervals,
    )
    best_match = F.expr(
        "max_by(struct(action, pattern, category, valid_from), struct(n_labels, n_segments)) AS entry"
    )
    joined = lookup_join(
        keyed,
        settle(matches.groupBy("url", "moment").agg(best_match)),
        ["url", "moment"],
    )

    entry_cols = ("pattern", "category", "valid_from")
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in captures.drop("blocked", *entry_cols).columns
    ]
    blocked = F.col("entry.action").eqNullSafe("block").alias("blocked")
    return joined.select(
        *passthrough_cols, blocked, *(f"entry.{name}" for name in entry_cols)
    )


def _end_of_time(df: DataFrame) -> Column:
    return F.lit(END_OF_TIME).cast(df.schema["valid_from"].dataType)


def _split_url(url: Column) -> tuple[Column, Column]:
    """Split a URL into host labels and path segments."""
    labels = F.split(F.lower(F.regexp_extract(url, URL_PATTERN, 1)), r"\.")
    return F.array_remove(labels, ""), F.array_remove(
        F.split(F.regexp_extract(url, URL_PATTERN, 2), "/"), ""
    )


def _generate_candidate_patterns(
    captures: DataFrame, max_labels: int, max_segments: int
) -> DataFrame:
    """Explode each URL into every pattern that would match it, up to the blocklist's maximum host and path depth."""
    labels, segments = _split_url(F.col("url"))
    parsed = captures.withColumns({"labels": labels, "segments": segments}).where(
        "size(labels) > 0"
    )
    host_expr = "array_join(slice(labels, -n_labels, n_labels), '.')"
    return (
        parsed.selectExpr(
            "*",
            f"explode(sequence(1, least(size(labels), {max(max_labels, 1)}))) AS n_labels",
        )
        .selectExpr(
            "*",
            f"explode(sequence(0, least(size(segments), {max_segments}))) AS n_segments",
        )
        .selectExpr(
            "*",
            f"concat_ws('/', {host_expr}, slice(segments, 1, n_segments)) AS pattern",
        )
        .drop("labels", "segments")
    )


def _as_of_join(candidates: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each candidate to the interval of its pattern that contains its ``moment``, dropping unmatched rows."""
    start_events = intervals.select(
        "pattern", F.col("valid_from").alias("moment"), F.struct("*").alias("entry")
    )
    # Start events have a null URL, so they sort before captures with the same timestamp.
    timeline = start_events.unionByName(
        candidates, allowMissingColumns=True
    ).withColumn("turn", F.struct("moment", "url"))
    filled = forward_fill(timeline, ["pattern"], "turn", "entry").where(
        "url IS NOT NULL AND entry IS NOT NULL"
    )
    return filled.select(*candidates.drop("pattern").columns, "entry.*").where(
        "valid_to IS NULL OR moment < valid_to"
    )
