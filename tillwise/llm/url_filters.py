"""Point-in-time matching of web captures against URL blocklists and allowlists.

Timestamped list entries are converted to validity intervals. Each capture is expanded to every
domain and path prefix that covers its URL, an as-of join finds the intervals containing its fetch
time, and the most specific entry wins. Only DataFrame functions are used, and the lists may be of
any size.

A frequently updated pattern has many short intervals. To avoid joining each capture to all of them,
an interval is assigned to the one or two time bins it overlaps, in the finest tier whose bin width
is at least its duration.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    array_position,
    array_remove,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    floor,
    greatest,
    isnull,
    lead,
    least,
    length,
    lit,
    lower,
    max_by,
    nullif,
    regexp_extract,
    replace,
    sequence,
    size,
    split,
    struct,
    substr,
    substring_index,
    translate,
    trim,
    try_divide,
    try_url_decode,
    unix_seconds,
    when,
    zeroifnull,
)

from tillwise.llm.skew import salted_join
from tillwise.workspace import stage

# In ascending priority. Breaks ties between simultaneous changes and equally specific entries.
ACTIONS = ("remove", "allow", "block")

# Bin widths in seconds: an hour and 32 days. Longer intervals, at most twelve a year, are unbinned.
_TIER_BIN_SECONDS = (3600, 32 * 86400)
_UNBINNED = 0

# An optional scheme and user, then the host (group 1), an optional port, and the path (group 2).
_URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?+(?:[^/?#]*@)?+"
    r"(\[[^\]/]*\]|[^/?#:\s]++)(?::\d*)?(/[^?#]*+)?\s*(?:[?#]|$)"
)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert a change log to validity intervals with ``list_name``, ``pattern`` and ``action``.

    A change has a ``list_name``, a ``pattern`` (a domain, optionally with a path), an ``action``
    from `ACTIONS`, a ``listed_at`` timestamp and an optional ``expires_at``. It is valid from
    ``valid_from`` (inclusive) to ``valid_to`` (exclusive), which is the earlier of its expiry and
    the list's next change to the pattern, or null if open-ended. Changes missing a pattern, a known
    action or a timestamp are ignored. Duplicates are removed, keeping the latest expiry.
    """
    labels, segments = _parse_url(col("pattern"))
    parsed = entries.select(
        struct("list_name", _build_pattern(labels, segments).alias("pattern")).alias(
            "entry"
        ),
        col("listed_at").cast("timestamp").alias("valid_from"),
        struct(
            _action_priority().alias("strength"),
            isnull("expires_at").alias("lasting"),
            col("expires_at").cast("timestamp").alias("expires_at"),
            "action",
        ).alias("change"),
    )
    changes = (
        parsed.filter(
            (col("change.strength") > 0) & col("entry.pattern").rlike("^[^/]")
        )
        .dropna(subset=["valid_from"])
        .groupBy("entry", "valid_from")
        .agg(F.max("change").alias("change"))
    )
    intervals = _with_next_change(stage(changes)).select(
        "entry.*",
        "change.action",
        "valid_from",
        least("next_change", "change.expires_at").alias("valid_to"),
    )
    return intervals.filter(
        (col("action") != "remove") & _is_valid_after(col("valid_from"))
    )


def apply_url_filters(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each capture's ``page_id``, ``url``, ``fetched_at``, ``host`` and ``blocked`` flag.

    The winning entry's columns from `build_validity_intervals` follow, or nulls if none matches. A
    domain matches its subdomains and a path its subpaths, on whole labels and segments. Scheme,
    user, port, query, fragment and host case are ignored. Precedence goes to the most labels, then
    the most segments, then block over allow, then the latest entry.

    A capture with a null or hostless URL, or with no fetch time, matches no entry and is not
    blocked. Duplicate captures are preserved. URLs of any length and empty tables are supported.
    Other columns are ignored, regardless of their names.
    """
    intervals = stage(_bin_intervals(build_validity_intervals(entries)))
    labels, segments = _parse_url(col("url"))
    parsed = stage(
        captures.select(
            "page_id",
            "url",
            "fetched_at",
            struct(
                _build_pattern(labels, segments).alias("address"),
                col("fetched_at").cast("timestamp").alias("at"),
            ).alias("visit"),
        )
    )
    lookup_keys = _build_lookup_keys(parsed.select("visit").distinct(), intervals)
    fetched_at = col("visit.at")
    active_matches = salted_join(
        lookup_keys, intervals, ["pattern", "tier", "bin"]
    ).filter((col("valid_from") <= fetched_at) & _is_valid_after(fetched_at))
    entry = struct("list_name", "pattern", "action", "valid_from", "valid_to")
    precedence = struct(
        "labels", "segments", _action_priority(), "valid_from", "list_name"
    )
    best_matches = active_matches.groupBy("visit").agg(
        max_by(entry, precedence).alias("entry")
    )
    return salted_join(parsed, best_matches, ["visit"], "left").select(
        "page_id",
        "url",
        "fetched_at",
        nullif(substring_index("visit.address", "/", 1), lit("")).alias("host"),
        col("entry.action").eqNullSafe("block").alias("blocked"),
        "entry.*",
    )


def _with_next_change(
    changes: DataFrame, bin_widths: Sequence[int] = _TIER_BIN_SECONDS
) -> DataFrame:
    """Add the timestamp of the entry's next change, avoiding a window over its whole history.

    This is the next change in the same time bin, or else the first change in a later bin. The
    latter is found by recursing on each bin's first change with wider bins.
    """
    if not bin_widths:
        entry_window = Window.partitionBy("entry").orderBy("valid_from")
        return changes.withColumn("next_change", lead("valid_from").over(entry_window))
    keys = ["entry", f"bin_{bin_widths[0]}"]
    binned = changes.withColumn(
        keys[1], floor(unix_seconds("valid_from") / bin_widths[0])
    )
    first_per_bin = binned.groupBy(*keys).agg(F.min("valid_from").alias("valid_from"))
    next_bin_changes = _with_next_change(first_per_bin, bin_widths[1:]).select(
        *keys, "next_change"
    )
    next_in_bin = lead("valid_from").over(
        Window.partitionBy(*keys).orderBy("valid_from")
    )
    return binned.join(next_bin_changes, keys).withColumn(
        "next_change", coalesce(next_in_bin, "next_change")
    )


def _bin_intervals(intervals: DataFrame) -> DataFrame:
    """Explode intervals into time bins, adding the ``tier`` and the label and segment counts."""
    start = unix_seconds("valid_from")
    end = unix_seconds("valid_to")
    candidate_tiers = [when(end - start <= width, width) for width in _TIER_BIN_SECONDS]
    host = substring_index("pattern", "/", 1)
    tiered = intervals.withColumns(
        {
            "labels": size(split(host, r"\.")),
            "segments": size(split("pattern", "/")) - 1,
            "tier": coalesce(*candidate_tiers, lit(_UNBINNED)),
        }
    )
    return tiered.withColumn("bin", explode(sequence(_time_bin(start), _time_bin(end))))


def _build_lookup_keys(visits: DataFrame, intervals: DataFrame) -> DataFrame:
    """Build the ``pattern``, ``tier`` and ``bin`` join keys of every interval a visit could match.

    Skips unused tiers, and patterns with fewer or more parts than any listed pattern.
    """
    min_labels, max_labels, max_segments, tiers = intervals.agg(
        F.min("labels"), F.max("labels"), F.max("segments"), collect_set("tier")
    ).first()
    address = col("visit.address")
    host = substring_index(address, "/", 1)
    num_labels = least(size(split(host, r"\.")), lit(max_labels))
    num_segments = least(size(split(address, "/")) - 1, lit(max_segments))
    expanded = (
        visits.filter(num_labels >= lit(min_labels))
        .withColumn(
            "labels", explode(sequence(lit(min_labels).cast("int"), num_labels))
        )
        .withColumn("segments", explode(sequence(lit(0), num_segments)))
    )
    domain = call_function("substring_index", host, lit("."), -col("labels"))
    path = substr(address, length(host) + 1)
    prefix = call_function("substring_index", path, lit("/"), col("segments") + 1)
    return (
        expanded.select("visit", concat(domain, prefix).alias("pattern"))
        .withColumn("tier", explode(lit(sorted(tiers)).cast("array<int>")))
        .withColumn("bin", _time_bin(unix_seconds("visit.at")))
    )


def _time_bin(seconds: Column) -> Column:
    return zeroifnull(floor(try_divide(seconds, col("tier"))))


def _is_valid_after(timestamp: Column) -> Column:
    return isnull("valid_to") | (col("valid_to") > timestamp)


def _action_priority() -> Column:
    return array_position(lit(list(ACTIONS)), col("action"))


def _parse_url(url: Column) -> tuple[Column, Column]:
    """Parse a URL into its lower-cased host labels and decoded path segments."""
    url = translate(trim(url), "\\", "/")
    host, path = (regexp_extract(url, _URL_PATTERN, group) for group in (1, 2))
    decoded = coalesce(try_url_decode(replace(path, lit("+"), lit("%2B"))), path)
    segments = array_remove(array_remove(split(decoded, "/"), ""), ".")
    resolved = aggregate(segments, array().cast("array<string>"), _resolve_path_segment)
    return (
        array_remove(split(lower(host), r"\."), ""),
        when(array_contains(segments, ".."), resolved).otherwise(segments),
    )


def _resolve_path_segment(path: Column, segment: Column) -> Column:
    parent = F.slice(path, 1, greatest(size(path) - 1, lit(0)))
    return when(segment == "..", parent).otherwise(array_append(path, segment))


def _build_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)
