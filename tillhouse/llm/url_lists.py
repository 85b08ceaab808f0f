"""Point-in-time matching of captures against the URL blocklists and allowlists in effect at fetch time.

Each list is a changelog of timestamped entries. An entry matches a host and its subdomains, optionally restricted to a
path prefix. URLs are normalized, so scheme, user, port, query, fragment, case, percent-encoding and dot segments do
not affect matching.

The as-of join sorts captures and validity intervals into one timeline per list and target, then forward-fills the
latest interval. Timelines are split into evenly sized partitions, so hot hosts and long histories do not cause skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat_ws,
    explode,
    greatest,
    least,
    lit,
    lower,
    regexp_extract,
    replace,
    reverse,
    sequence,
    size,
    split,
    struct,
    substring_index,
    trim,
    try_url_decode,
    unix_micros,
    when,
    xxhash64,
)

from tillhouse.llm.corpus import join_results
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ordered import with_preceding_aggregate
from tillhouse.session import scratch_table

# In ascending order of precedence, which breaks ties between entries with the same list, target and timestamp.
ACTIONS = ["remove", "allow", "block"]

_URL_PATTERN = r"^\s*+(?:[a-z][a-z0-9+.-]*+://|//)?+(?:[^/?#]*@)?+(\[[0-9a-f:.]+\]|[^\s/?#:]+)(?::\d*)?(?=[/?#]|\s*$)([^?#]*)"


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return the [``valid_from``, ``valid_to``) interval of each ``action`` per ``list_name`` and ``target``.

    ``entries`` has ``list_name``, ``entry``, ``action`` (one of ``ACTIONS``), ``listed_at`` and ``expires_at``. An
    entry is valid until it expires or is superseded by a newer one for the same list and target; a null ``valid_to``
    means it is still active. Entries without a host, a timestamp or a known action are ignored. Among duplicates, the
    one that expires last is kept.
    """
    action = lower(trim("action"))
    expires_at = col("expires_at").try_cast("timestamp")
    precedence = array_position(lit(ACTIONS), action)
    ranked_entry = struct(
        precedence,
        expires_at.isNull(),
        expires_at.alias("expires_at"),
        action.alias("action"),
    )
    changes = (
        entries.filter((precedence > 0) & (size(_host_labels("entry")) > 0))
        .groupBy(
            "list_name",
            _build_target_key(_host_labels("entry"), _path_segments("entry")).alias(
                "target"
            ),
            col("listed_at").try_cast("timestamp").alias("valid_from"),
        )
        .agg(F.max(ranked_entry).alias("ruling"))
        .filter(col("valid_from").isNotNull())
        .withColumns(
            {"age": -unix_micros("valid_from"), "changed_at": col("valid_from")}
        )
    )
    changes = with_preceding_aggregate(
        changes, ["target", "list_name"], ["age"], F.min, "changed_at", "next_change"
    )
    valid_to = least("next_change", "ruling.expires_at")
    intervals = changes.select(
        "list_name", "target", "ruling.action", "valid_from", valid_to.alias("valid_to")
    )
    return intervals.filter(
        "action <> 'remove' AND (valid_to IS NULL OR valid_from < valid_to)"
    )


def apply_url_lists(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a ``verdict`` and a ``kept`` flag to each capture, based on its ``url`` and ``fetched_at``.

    Entries active at fetch time are ranked by longest host, then longest path, then block over allow. The best match
    is returned in ``list_name``, ``target``, ``valid_from`` and ``valid_to``. If nothing matches, the URL is null or
    malformed, or the timestamp is null, these columns are null and the verdict is ``unlisted``. ``kept`` is true for
    every verdict except ``block``.
    """
    intervals = scratch_table(build_validity_intervals(entries))
    host = substring_index("target", "/", 1)
    max_depths = intervals.agg(
        F.max(size(split(host, r"\."))), F.max(size(split("target", "/")) - 1)
    ).first()
    host_depth, path_depth = (depth or 0 for depth in max_depths)

    # Truncate URLs to the maximum entry depth. Captures with the same key share a verdict and are evaluated once.
    join_key = struct(
        reverse(F.slice(reverse(_host_labels("url")), 1, host_depth)).alias("labels"),
        F.slice(_path_segments("url"), 1, path_depth).alias("segments"),
        col("fetched_at").try_cast("timestamp").alias("at"),
    )
    matches = _as_of_join(
        _explode_candidate_targets(captures.select(join_key.alias("key")).distinct()),
        intervals,
    )
    columns = (
        col("action").alias("verdict"),
        "list_name",
        "target",
        "valid_from",
        "valid_to",
    )
    ranked_entry = struct(
        "n_labels",
        "n_segments",
        col("action") == "block",
        struct(*columns).alias("entry"),
    )
    best_matches = (
        matches.groupBy("key")
        .agg(F.max(ranked_entry)["entry"].alias("entry"))
        .select("key", "entry.*")
    )
    verdict = coalesce("verdict", lit("unlisted"))
    return join_results(captures, join_key, best_matches).withColumns(
        {"verdict": verdict, "kept": verdict != "block"}
    )


def _host_labels(url_col: str) -> Column:
    return array_remove(
        split(regexp_extract(lower(url_col), _URL_PATTERN, 1), r"\."), ""
    )


def _path_segments(url_col: str) -> Column:
    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))
        child = array_append(acc, segment)
        return (
            when(segment.isin("", "."), acc)
            .when(segment == "..", parent)
            .otherwise(child)
        )

    path = trim(regexp_extract(lower(url_col), _URL_PATTERN, 2))
    decoded = coalesce(lower(try_url_decode(replace(path, lit("+"), lit("%2B")))), path)
    return aggregate(
        split(decoded, "/"), array().cast("array<string>"), resolve_segment
    )


def _build_target_key(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _explode_candidate_targets(captures: DataFrame) -> DataFrame:
    """Explode each capture into one row per combination of host suffix and path prefix."""
    labels = col("key.labels")
    segments = col("key.segments")
    target = _build_target_key(
        F.slice(labels, -col("n_labels"), col("n_labels")),
        F.slice(segments, 1, col("n_segments")),
    )
    suffix_lengths = when(
        (size(labels) > 0) & col("key.at").isNotNull(), sequence(lit(1), size(labels))
    )
    return (
        captures.withColumn("n_labels", explode(suffix_lengths))
        .withColumn("n_segments", explode(sequence(lit(0), size(segments))))
        .withColumn("target", target)
    )


def _as_of_join(candidates: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each candidate to the interval in each list that is active for its target at its fetch time."""
    matched = join_lookup(
        candidates,
        intervals.select("target", "list_name").distinct(),
        ["target"],
        "inner",
    )
    interval = struct("valid_from", "valid_to", "action").alias("interval")
    interval_starts = intervals.select(
        "target", "list_name", col("valid_from").alias("at"), interval
    )
    # Interval starts have a null tie-breaker, so they sort before captures with the same timestamp.
    fetches = matched.withColumns({"at": col("key.at"), "tie": xxhash64("key")})
    timeline = fetches.unionByName(interval_starts, allowMissingColumns=True)
    return (
        with_preceding_aggregate(
            timeline,
            ["target", "list_name"],
            ["at", "tie"],
            F.max,
            "interval",
            "latest",
        )
        .filter(
            "key IS NOT NULL AND latest IS NOT NULL AND (latest.valid_to IS NULL OR at < latest.valid_to)"
        )
        .select(*candidates.columns, "list_name", "latest.*")
    )
