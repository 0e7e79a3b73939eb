"""Turning logged chats with tool use into ordered, validated, canonical JSON, with built-in functions only.

A *message* has ``conv_id``, ``turn``, ``role`` and ``text``. Its ``tool_calls`` are structs of ``id``, ``name``,
``arguments`` (JSON text) and ``depends_on`` (ids of calls whose results it needs). A message with the role ``tool``
is the result of the call named by its ``tool_call_id``. A *tool* has a ``name`` and a JSON Schema, ``parameters``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ovenbook.llm.json_schema import parse_strict_json, violations
from ovenbook.operators.joins import Lookup
from ovenbook.operators.sequences import with_skew_safe_window, split_skewed_keys
from ovenbook.sources.scratch import Workspace

_MESSAGE_COLUMNS = ("conv_id", "turn", "role", "text", "tool_calls", "tool_call_id")


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """One row for each message, call and result: ``conv_id, position, kind, call_id, errors, json``.

    Positions count from 1 in a topological order: a message, then its calls, each after those that it depends on and
    directly before its result, wherever that was logged. The JSON has sorted keys, no spaces and no null fields.
    A conversation may have any length: it is never gathered in one row, and a long one is shared among tasks.

    Nothing faulty is dropped; ``errors`` names what is wrong:

    - of a call: ``missing_id``, ``duplicate_id`` (the first call owns the id), ``no_result``, ``unknown_tool``,
      ``invalid_json``, ``dependency_cycle`` (in or behind one), ``unknown_dependency``, ``later_dependency`` (on a
      call of a later message), and the violations of the tool's schema;
    - of a result: ``no_call``, in which case it stays at its own turn, and ``duplicate_result``.

    Repeated rows count once, and other columns are ignored. Null turns come first, and messages tied in ``turn`` are
    ordered by a hash. A null ``conv_id`` is a conversation like any other, and a null text is empty. Of tools with
    one name, the least schema text counts; a null schema allows anything.
    """
    tie = F.xxhash64(F.to_json(F.struct(*_MESSAGE_COLUMNS))).alias("tie")
    logged = messages.select(*_MESSAGE_COLUMNS, F.struct("turn", tie).alias("message"))
    is_result = F.col("role").eqNullSafe("tool")
    results = logged.filter(is_result).select(
        "conv_id", _order_key(F.lit(0)), _call_join_key("tool_call_id"), "text"
    )

    lasting = Workspace(messages.sparkSession)
    with Workspace(messages.sparkSession) as work:
        calls = work.table(_validate_calls(logged, tools))
        # As a table of its own, the ledger is computed once, and adaptive execution can split a hot id's join.
        ledger = work.table(_ledger(calls, results)).hint("shuffle_hash")
        tool_use = lasting.table(
            _build_call_events(calls, ledger).union(
                _build_result_events(results, ledger)
            )
        )

    said = _to_canonical_json(
        F.coalesce("text", F.lit("")).alias("content"),
        "role",
        F.lit("message").alias("type"),
    )
    events = _build_events(
        logged.filter(~is_result),
        "message",
        [_order_key(F.lit(0))],
        F.lit(None),
        _collect_errors(),
        said,
    )
    return _assign_positions(events.union(tool_use)).select(
        "conv_id", "position", "kind", "call_id", "errors", "json"
    )


def _assign_positions(events: DataFrame) -> DataFrame:
    """Each different event with its ``position``. For all but long conversations, one sort also drops the repeats."""
    short, long = split_skewed_keys(events, ["conv_id"])
    in_order = Window.partitionBy("conv_id").orderBy("order", "json")
    is_repeat = F.row_number().over(in_order) > F.rank().over(in_order)
    ranked = short.withColumns(
        {
            "position": F.dense_rank().over(in_order).cast("bigint"),
            "is_repeat": is_repeat,
        }
    )
    numbered = ranked.filter(~F.col("is_repeat")).drop("is_repeat")
    if long is None:
        return numbered
    return numbered.union(
        with_skew_safe_window(
            long.distinct(), ["conv_id"], ["order"], totals={"position": F.lit(1)}
        )
    )


def _order_key(rank: Column) -> Column:
    return F.struct("message", rank.alias("rank")).alias("place")


def _call_join_key(call_id: str) -> Column:
    return F.struct("conv_id", F.col(call_id).alias("id")).alias("link")


def _collect_errors(**conditions: Column) -> Column:
    found = F.array(*(F.when(holds, name) for name, holds in conditions.items()))
    return F.array_compact(found.cast("array<string>"))


def _to_canonical_json(*sorted_fields: Column | str) -> Column:
    return F.to_json(F.struct(*sorted_fields), {"ignoreNullFields": "true"})


def _build_events(
    rows: DataFrame,
    kind: str,
    order: list[Column],
    call_id: Column,
    errors: Column,
    json: Column,
) -> DataFrame:
    columns = F.array(*order), F.lit(kind), call_id.cast("string"), errors, json
    return rows.select("conv_id", *columns).toDF(
        "conv_id", "order", "kind", "call_id", "errors", "json"
    )


def _validate_calls(logged: DataFrame, tools: DataFrame) -> DataFrame:
    """Each call with its ``json``, and the faults that its own message and its tool reveal."""
    calls = logged.select(
        "conv_id",
        "message",
        F.posexplode(_topological_sort("tool_calls")).alias("rank", "call"),
    )
    calls = calls.select(
        "conv_id", _order_key(F.col("rank") + 1), _call_join_key("call.id"), "call.*"
    )
    schemas = Lookup(
        tools.groupBy("name").agg(
            F.coalesce(F.min("parameters"), F.lit("{}")).alias("schema")
        ),
        "name",
    )
    value = F.col("value")
    json = _to_canonical_json(
        value.alias("arguments"),
        F.sort_array(
            F.array_distinct(F.array_compact(F.coalesce("depends_on", F.array())))
        ).alias("depends_on"),
        "id",
        "name",
        F.when(value.isNull(), F.col("arguments")).alias("raw_arguments"),
        F.lit("call").alias("type"),
    )
    return (
        schemas.join(calls)
        .withColumn("value", parse_strict_json(F.col("arguments")))
        .select(
            *("conv_id", "place", "link", "name", "depends_on", "stuck"),
            F.col("schema").isNull().alias("unknown_tool"),
            value.isNull().alias("invalid_json"),
            violations(value, F.col("schema")).alias("violations"),
            json.alias("json"),
        )
    )


def _topological_sort(calls: str) -> Column:
    """Kahn's algorithm over the calls of one message. Those that never become ready come last, marked ``stuck``."""

    def release(state: Column, _: Column) -> Column:
        def waits(call: Column) -> Column:
            return F.coalesce(
                F.arrays_overlap(call["depends_on"], state["waiting"]["id"]),
                F.lit(False),
            )

        ready = F.filter(state["waiting"], lambda call: ~waits(call))
        return F.struct(
            F.concat(state["done"], ready).alias("done"),
            F.filter(state["waiting"], waits).alias("waiting"),
        )

    def marked(calls: Column, stuck: bool) -> Column:
        fields = ("id", "name", "arguments", "depends_on")
        return F.transform(
            calls,
            lambda call: F.struct(
                *(call[name].alias(name) for name in fields),
                F.lit(stuck).alias("stuck"),
            ),
        )

    given = F.filter(calls, lambda call: call.isNotNull())
    start = F.struct(F.slice(given, 1, 0).alias("done"), given.alias("waiting"))
    return F.aggregate(
        given,
        start,
        release,
        lambda state: F.concat(
            marked(state["done"], False), marked(state["waiting"], True)
        ),
    )


def _ledger(calls: DataFrame, results: DataFrame) -> DataFrame:
    """One row for each id, however often it is used: the place and tool of its first call, and its first result."""
    asked = calls.select("link", F.struct("place", "name").alias("owner"))
    both = asked.unionByName(
        results.select("link", F.col("place").alias("answer")), allowMissingColumns=True
    )
    firsts = F.min("owner").alias("owner"), F.min("answer").alias("answer")
    return both.filter(F.col("link.id").isNotNull()).groupBy("link").agg(*firsts)


def _build_call_events(calls: DataFrame, ledger: DataFrame) -> DataFrame:
    caller = F.struct("conv_id", "place").alias("caller")
    needs = calls.withColumn("needed", F.explode(F.array_compact("depends_on"))).select(
        caller, _call_join_key("needed")
    )
    unknown = F.col("owner").isNull()
    later = F.col("owner.place.message") > F.col("caller.place.message")
    unmet = needs.join(ledger, "link", "left").filter(unknown | later)
    faults = unmet.groupBy("caller").agg(
        F.bool_or(unknown).alias("unknown"), F.bool_or(later).alias("later")
    )
    linked = (
        calls.select("*", caller)
        .join(ledger, "link", "left")
        .join(faults.hint("shuffle_hash"), "caller", "left")
    )
    errors = _collect_errors(
        missing_id=F.col("link.id").isNull(),
        duplicate_id=F.col("owner.place") != F.col("place"),
        no_result=F.col("answer").isNull(),
        unknown_tool=F.col("unknown_tool"),
        invalid_json=F.col("invalid_json"),
        dependency_cycle=F.col("stuck"),
        unknown_dependency=F.col("unknown"),
        later_dependency=F.col("later"),
    )
    return _build_events(
        linked,
        "call",
        [F.col("place")],
        F.col("link.id"),
        F.concat(errors, "violations"),
        F.col("json"),
    )


def _build_result_events(results: DataFrame, ledger: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    content = F.coalesce(parse_strict_json(text), text.cast("variant"))
    json = _to_canonical_json(
        content.alias("content"), "link.id", "owner.name", F.lit("result").alias("type")
    )
    errors = _collect_errors(
        no_call=F.col("owner").isNull(),
        duplicate_result=F.col("answer") != F.col("place"),
    )
    order = [F.coalesce("owner.place", "place"), F.col("place")]
    return _build_events(
        results.join(ledger, "link", "left"),
        "result",
        order,
        F.col("link.id"),
        errors,
        json,
    )
