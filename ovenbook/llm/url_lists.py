"""Check each captured page against the URL blocklists and allowlists in effect at its fetch time.

A list *entry* has a ``list_name``, a ``pattern``, an ``action`` (``block``, ``allow`` or ``remove``) and an
``effective_at`` timestamp. A pattern is a host, which also matches its subdomains, optionally followed by whole path
segments. Matching ignores schemes, credentials, ports, queries, fragments, percent-encoding and host case.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovenbook.functions.columns import unique_column_name
from ovenbook.llm.corpus import expand_struct
from ovenbook.operators.joins import Lookup
from ovenbook.operators.sequences import with_skew_safe_window

_URL_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)(?::\d*)?([^?#]*)"
_IP_HOST_PATTERN = r"^(\[|[0-9.]+$)"
_MAX_TIME_MICROS = 2**59
_SCALE_BITS = 4


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return the intervals ``[valid_from, valid_to)`` in which each list blocked or allowed each pattern.

    An entry is valid until the list's next different entry for the pattern; ``valid_to`` is null if there is none.
    On timestamp ties, the precedence is ``block``, then ``allow``, then ``remove``. Repeated entries have no effect.
    Entries with a null field, no host or an unknown action are ignored.
    """
    actions = F.lit(["remove", "allow", "block"])
    normalized = entries.filter(F.size(_host_labels("pattern")) > 0).select(
        "list_name",
        _pattern(_host_labels("pattern"), _path_segments("pattern")).alias("pattern"),
        F.array_position(actions, F.col("action")).cast("int").alias("strength"),
        _to_micros("effective_at").alias("since"),
    )
    keys = ["list_name", "pattern"]
    deduped = (
        normalized.dropna()
        .filter("strength > 0")
        .groupBy(*keys, "since")
        .agg(F.max("strength").alias("strength"))
    )
    changes = with_skew_safe_window(
        deduped, keys, ["since"], previous={"before": F.col("strength")}
    )
    changes = changes.filter(~F.col("strength").eqNullSafe(F.col("before")))
    intervals = with_skew_safe_window(
        changes, keys, [-F.col("since")], previous={"until": F.col("since")}
    )
    return intervals.filter("strength > 1").select(
        *keys,
        F.element_at(actions, F.col("strength")).alias("action"),
        F.timestamp_micros("since").alias("valid_from"),
        F.timestamp_micros("until").alias("valid_to"),
    )


def flag_blocked_captures(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Flag whether each ``url`` was ``blocked`` at ``fetched_at``, and add the best match's list, pattern and start.

    Matching intervals are ranked by longest host, then longest path, then ``block`` over ``allow``, then greatest
    list name. A capture with no match, a null or hostless URL, or a null timestamp is not blocked. Duplicate
    captures are evaluated once, but all are returned.

    Both joins are equi-joins: each interval is indexed by the one or two time buckets (``cell``) it overlaps, each up
    to sixteen times its length. A capture therefore joins to few intervals per list, however often the entries for
    its host changed.
    """
    start = _to_micros("valid_from")
    stop = F.coalesce(_to_micros("valid_to"), F.lit(_MAX_TIME_MICROS))
    with_scale = intervals.withColumn(
        "scale", (F.ceil(F.length(F.bin(stop - start)) / _SCALE_BITS) * _SCALE_BITS)
    )
    bucketed = with_scale.withColumn(
        "cell", F.explode(F.sequence(_cell(start), _cell(stop - 1)))
    )
    interval_lookup = Lookup(bucketed, "pattern", "scale", "cell")
    scale_lookup = Lookup(
        interval_lookup.rows.select("pattern", "scale").distinct(), "pattern"
    )
    depths = F.size(_host_labels("pattern")), F.size(_path_segments("pattern"))
    max_labels, max_segments = scale_lookup.rows.agg(
        *(F.zeroifnull(F.max(depth)) for depth in depths)
    ).first()

    capture_key = F.struct(
        F.col("url").alias("url"), _to_micros("fetched_at").alias("time")
    )
    deduped = captures.select(capture_key.alias("capture")).distinct()
    deduped = deduped.withColumns(
        {
            "labels": _host_labels("capture.url"),
            "segments": _path_segments("capture.url"),
        }
    )
    probes = deduped.select(
        "capture",
        F.explode(_candidate_patterns(max_labels, max_segments)).alias("pattern"),
    )
    fetch_time = F.col("capture.time")
    matches = interval_lookup.join(
        scale_lookup.join(probes, "inner").withColumn("cell", _cell(fetch_time)),
        "inner",
    )
    decision = F.struct(
        (F.col("action") == "block").alias("blocked"),
        "list_name",
        "pattern",
        "valid_from",
    )
    best_match = F.max(F.struct(*depths, decision.alias("verdict")))["verdict"]
    decisions = (
        matches.filter((start <= fetch_time) & (fetch_time < stop))
        .groupBy("capture")
        .agg(best_match)
    )

    key_col = unique_column_name(captures, "capture")
    decision_col = unique_column_name(captures, "verdict")
    joined = Lookup(decisions.toDF(key_col, decision_col), key_col).join(
        captures.withColumn(key_col, capture_key)
    )
    return (
        expand_struct(joined, F.col(decision_col))
        .drop(key_col, decision_col)
        .withColumn("blocked", F.coalesce("blocked", F.lit(False)))
    )


def _to_micros(time_col: str) -> Column:
    return F.unix_micros(F.col(time_col).cast("timestamp"))


def _cell(time_micros: Column) -> Column:
    return F.call_function("shiftright", time_micros, F.col("scale").cast("int"))


def _host_labels(url_col: str) -> Column:
    """Split a URL's host into labels. An IP address is kept as a single label because it has no parent domains."""
    host = F.lower(F.regexp_extract(url_col, _URL_PATTERN, 1))
    return F.when(host.rlike(_IP_HOST_PATTERN), F.array(host)).otherwise(
        F.array_remove(F.split(host, r"\."), "")
    )


def _path_segments(url_col: str) -> Column:
    """Split a URL's path into segments and normalize their percent-encoding."""
    parts = F.array_remove(
        F.split(F.rtrim(F.regexp_extract(url_col, _URL_PATTERN, 2)), "/"), ""
    )
    return F.transform(
        parts,
        lambda part: F.url_encode(
            F.coalesce(
                F.try_url_decode(F.replace(part, F.lit("+"), F.lit("%2B"))), part
            )
        ),
    )


def _pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def _candidate_patterns(max_labels: int, max_segments: int) -> Column:
    """Return every pattern that matches the row's ``labels`` and ``segments``, up to the given maximum depths."""
    host_lengths = F.sequence(
        F.lit(1), F.greatest(F.least(F.size("labels"), F.lit(max_labels)), F.lit(1))
    )
    path_lengths = F.sequence(
        F.lit(0), F.least(F.array_size("segments"), F.lit(max_segments))
    )

    def build_host_patterns(host_length: Column) -> Column:
        host = F.slice("labels", -host_length, host_length)
        return F.transform(
            path_lengths,
            lambda path_length: _pattern(host, F.slice("segments", 1, path_length)),
        )

    return F.flatten(F.transform(host_lengths, build_host_patterns))
