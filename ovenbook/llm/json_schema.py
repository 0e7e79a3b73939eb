"""Strict JSON parsing and JSON Schema validation using built-in functions. Values and schemas are both columns.

The following keywords are supported at any depth:

- all values: ``type``, ``enum``, ``const``, ``allOf``, ``anyOf``, ``oneOf``, ``not`` and ``$ref``;
- numbers: ``minimum``, ``maximum``, their exclusive forms and ``multipleOf``;
- strings: ``minLength`` and ``maxLength``;
- arrays: ``items``, ``prefixItems``, ``minItems``, ``maxItems`` and ``uniqueItems``;
- objects: ``properties``, ``additionalProperties``, ``required``, ``minProperties`` and ``maxProperties``.

Other keywords are ignored. That includes ``pattern``, because a single regex that Java cannot compile would fail the
whole job. As a result, ``additionalProperties`` is also ignored when ``patternProperties`` is present. A ``$ref`` must
point within its own schema; one that cannot be resolved, or that cycles on the same value, is a validation error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ovenbook.functions.columns import alias_columns

# Maps the first character of a JSON value to its type; anything else is a number.
_TYPES = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
_OBJECT = "map<string, variant>"
_ARRAY = "array<variant>"
# Minimum and maximum number of subschemas that a value may match for each combinator.
_COMBINATOR_BOUNDS = {"anyOf": (1, 2**31 - 1), "oneOf": (1, 1), "not": (0, 0)}
_ROOT_SCOPE = 0


def parse_strict_json(text: Column) -> Column:
    """Parse text into a variant, returning null unless it is exactly one JSON value with no duplicate keys.

    Spark's parser ignores trailing content, so the text is wrapped in an array where its checksum must follow it.
    """
    checksum = F.md5(text)
    parsed = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(',"'), checksum, F.lit('"]'))
    )
    return F.when(
        F.try_variant_get(parsed, "$[1]", "string") == checksum,
        F.try_variant_get(parsed, "$[0]", "variant"),
    )


def violations(value: Column, schema_text: Column) -> Column:
    """Validate a variant against a schema and return sorted ``path: keyword`` errors; empty if either is null.

    An *item* pairs a part of the value with a subschema. Items are validated breadth-first, and each belongs to a
    *scope*: the root schema, or one branch of a combinator such as ``anyOf``. Combinators are resolved afterwards,
    innermost first, by counting how many of their scopes have no errors.
    """

    def validate_level(state: Column, _: Column) -> Column:
        findings = F.flatten(
            F.transform(
                state["pending"], lambda item: _collect_findings(item, state["root"])
            )
        )
        children = F.flatten(
            F.transform(
                state["pending"], lambda item: _expand_item(item, state["root"])
            )
        )
        next_state = _build_struct(
            root=state["root"],
            pending=children,
            found=F.concat(state["found"], findings),
        )
        return F.when(F.size(state["pending"]) > 0, next_state).otherwise(state)

    root = F.try_parse_json(schema_text)
    root_item = _build_item(F.lit("$"), value, root, F.lit(_ROOT_SCOPE).cast("bigint"))
    initial = _build_struct(
        root=root,
        pending=_filter_checkable_items(F.array(root_item)),
        found=_empty_findings(),
    )
    levels = F.array_repeat(F.lit(0), _max_validation_depth(value, schema_text))
    return F.aggregate(
        levels, initial, validate_level, lambda state: _settled(state["found"])
    )


def _max_validation_depth(value: Column, schema_text: Column) -> Column:
    """Return an upper bound on the number of levels to validate.

    The brace count bounds the schema's depth, but references can traverse the schema again at each level of the value.
    """
    brace_count = F.zeroifnull(F.regexp_count(schema_text, F.lit(r"\{")))
    # The parser rejects values nested deeper than this.
    depth = F.least(
        F.zeroifnull(F.regexp_count(F.to_json(value), F.lit(r"[{\[]"))), F.lit(1000)
    )
    return F.when(
        schema_text.contains("$ref"), (2 * brace_count + 1) * (depth + 1)
    ).otherwise(brace_count + 1)


def _build_struct(**fields: Column) -> Column:
    return F.struct(*alias_columns(fields))


def _build_item(path: Column, value: Column, schema: Column, scope: Column) -> Column:
    """Build a validation item. ``followed`` tracks the references followed for this value, to detect cycles."""
    return _build_struct(
        path=path,
        value=value,
        schema=schema,
        scope=scope,
        followed=F.array().cast("array<string>"),
    )


def _filter_checkable_items(items: Column) -> Column:
    return F.coalesce(
        F.filter(
            items, lambda item: item["value"].isNotNull() & item["schema"].isNotNull()
        ),
        F.array(),
    )


def _get_keyword(item: Column, keyword: str, dtype: str) -> Column:
    return F.try_variant_get(item["schema"], f"$['{keyword}']", dtype)


def _get_value_as(item: Column, dtype: str) -> Column:
    return F.try_variant_get(item["value"], "$", dtype)


def _expand_item(item: Column, root: Column) -> Column:
    """Return child items for a value's properties or elements, and for subschemas that apply to the value itself."""

    def build_property_item(name: Column, value: Column, subschema: Column) -> Column:
        has_patterns = _get_keyword(item, "patternProperties", "variant").isNotNull()
        schema = F.coalesce(
            subschema,
            F.when(
                ~has_patterns, _get_keyword(item, "additionalProperties", "variant")
            ),
        )
        return _build_item(
            F.concat_ws(".", item["path"], name), value, schema, item["scope"]
        )

    def build_element_item(value: Column, index: Column) -> Column:
        schema = F.coalesce(
            F.get(_get_keyword(item, "prefixItems", _ARRAY), index),
            _get_keyword(item, "items", "variant"),
        )
        return _build_item(
            F.concat(item["path"], F.lit("["), index.cast("string"), F.lit("]")),
            value,
            schema,
            item["scope"],
        )

    properties = F.coalesce(
        _get_keyword(item, "properties", _OBJECT), F.create_map().cast(_OBJECT)
    )
    visited_refs = F.array_append(
        item["followed"], _get_keyword(item, "$ref", "string")
    )
    child_groups = [
        F.map_values(
            F.map_zip_with(
                _get_value_as(item, _OBJECT), properties, build_property_item
            )
        ),
        F.transform(_get_value_as(item, _ARRAY), build_element_item),
        F.transform(
            _get_keyword(item, "allOf", _ARRAY),
            lambda schema: item.withField("schema", schema),
        ),
        F.array(
            item.withField("schema", _resolve_ref(item, root)).withField(
                "followed", visited_refs
            )
        ),
        *(_expand_combinator(item, keyword) for keyword in _COMBINATOR_BOUNDS),
    ]
    return F.concat(*map(_filter_checkable_items, child_groups))


def _resolve_ref(item: Column, root: Column) -> Column:
    """Resolve an item's ``$ref`` against ``root``; null if it is missing, unresolvable or already visited."""

    def resolve_token(node: Column, token: Column) -> Column:
        name = F.replace(
            F.replace(token, F.lit("~1"), F.lit("/")), F.lit("~0"), F.lit("~")
        )
        property_value = F.try_element_at(F.try_variant_get(node, "$", _OBJECT), name)
        return F.coalesce(
            property_value,
            F.get(F.try_variant_get(node, "$", _ARRAY), name.try_cast("int")),
        )

    pointer = _get_keyword(item, "$ref", "string")
    is_valid_ref = pointer.rlike("^#(/|$)") & ~F.array_contains(
        item["followed"], pointer
    )
    return F.when(
        is_valid_ref,
        F.aggregate(
            F.regexp_extract_all(pointer, F.lit("/([^/]*)"), 1), root, resolve_token
        ),
    )


def _expand_combinator(item: Column, keyword: str) -> Column:
    """Return one item per subschema of a combinator, each in its own scope; null if the keyword is absent."""

    def build_branch_item(schema: Column, index: Column) -> Column:
        scope = F.xxhash64(
            item["scope"],
            F.lit(keyword),
            index,
            F.to_json(schema),
            F.to_json(item["value"]),
        )
        return item.withField("schema", schema).withField("scope", scope)

    keyword_value = _get_keyword(item, keyword, "variant")
    subschemas = F.coalesce(_get_keyword(item, keyword, _ARRAY), F.array(keyword_value))
    return F.when(keyword_value.isNotNull(), F.transform(subschemas, build_branch_item))


def _empty_findings() -> Column:
    return F.array().cast(
        "array<struct<scope: bigint, fault: string, scopes: array<bigint>, least: int, most: int>>"
    )


def _collect_findings(item: Column, root: Column) -> Column:
    """Collect an item's direct errors and deferred combinator checks.

    A finding is an error in its scope unless between ``least`` and ``most`` of its child ``scopes`` are error-free.
    """

    def build_finding(error: Column, scopes: Column, lower: int, upper: int) -> Column:
        return _build_struct(
            scope=item["scope"],
            fault=error,
            scopes=scopes,
            least=F.lit(lower),
            most=F.lit(upper),
        )

    def build_combinator_finding(keyword: str) -> Column:
        args = _expand_combinator(item, keyword)["scope"], *_COMBINATOR_BOUNDS[keyword]
        return F.when(
            _get_keyword(item, keyword, "variant").isNotNull(),
            build_finding(_format_error(item, keyword), *args),
        )

    direct = F.transform(
        _get_direct_errors(item, root),
        lambda error: build_finding(error, F.array().cast("array<bigint>"), 1, 1),
    )
    return F.concat(
        direct,
        F.filter(
            F.array(*map(build_combinator_finding, _COMBINATOR_BOUNDS)),
            lambda x: x.isNotNull(),
        ),
    )


def _settled(findings: Column) -> Column:
    def resolve(errors: Column, finding: Column) -> Column:
        match_count = F.size(F.array_except(finding["scopes"], errors["scope"]))
        is_satisfied = match_count.between(finding["least"], finding["most"])
        return F.when(is_satisfied, errors).otherwise(
            F.concat(errors, F.array(finding))
        )

    combinators = F.reverse(
        F.filter(findings, lambda finding: F.size(finding["scopes"]) > 0)
    )
    errors = F.aggregate(
        combinators,
        F.filter(findings, lambda finding: F.size(finding["scopes"]) == 0),
        resolve,
    )
    return F.sort_array(
        F.array_distinct(
            F.filter(errors, lambda error: error["scope"] == _ROOT_SCOPE)["fault"]
        )
    )


def _format_error(item: Column, keyword: str) -> Column:
    return F.concat(item["path"], F.lit(f": {keyword}"))


def _get_direct_errors(item: Column, root: Column) -> Column:
    """Return the errors that do not depend on validating an item's children or combinator branches."""
    failures = _check_keywords(item)
    failures["$ref"] = (
        _get_keyword(item, "$ref", "string").isNotNull()
        & _resolve_ref(item, root).isNull()
    )
    keyword_errors = F.array(
        *(
            F.when(failed, _format_error(item, keyword))
            for keyword, failed in failures.items()
        )
    )
    present_keys = F.map_keys(_get_value_as(item, _OBJECT))
    missing_keys = F.coalesce(
        F.array_except(_get_keyword(item, "required", "array<string>"), present_keys),
        F.array(),
    )
    required_errors = F.transform(
        missing_keys,
        lambda name: F.format_string("%s.%s: required", item["path"], name),
    )
    return F.concat(
        F.filter(keyword_errors, lambda error: error.isNotNull()), required_errors
    )


def _check_keywords(item: Column) -> dict[str, Column]:
    """Map each keyword to a condition that is true when the item violates it.

    Keywords are the left operand so that comparisons short-circuit on null when the schema omits the keyword.
    """
    text = F.to_json(item["value"])
    elements = _get_value_as(item, _ARRAY)
    type_lookup = F.map_from_arrays(F.lit(list(_TYPES)), F.lit(list(_TYPES.values())))
    json_type = F.coalesce(
        F.try_element_at(type_lookup, F.left(text, F.lit(1))), F.lit("number")
    )
    number, decimal = (
        F.when(json_type == "number", _get_value_as(item, dtype))
        for dtype in ("double", "decimal(38, 18)")
    )
    allowed = F.coalesce(
        _get_keyword(item, "type", "array<string>"),
        F.array(_get_keyword(item, "type", "string")),
    )
    is_integer = F.coalesce(number % 1 == 0, F.lit(False))
    divisor = _get_keyword(item, "multipleOf", "decimal(38, 18)")
    distinct_elements = F.array_distinct(
        F.transform(elements, lambda element: F.to_json(element))
    )
    failures = {
        "not allowed": ~F.try_variant_get(item["schema"], "$", "boolean"),
        "type": ~(
            F.array_contains(allowed, json_type)
            | (F.array_contains(allowed, "integer") & is_integer)
        ),
        "enum": ~F.exists(
            _get_keyword(item, "enum", _ARRAY), lambda option: F.to_json(option) == text
        ),
        "const": F.to_json(_get_keyword(item, "const", "variant")) != text,
        "exclusiveMinimum": _get_exclusive_bound(item, "exclusiveMinimum") >= number,
        "exclusiveMaximum": _get_exclusive_bound(item, "exclusiveMaximum") <= number,
        "multipleOf": F.when(divisor > 0, F.try_mod(decimal, divisor) != 0),
        "uniqueItems": F.when(
            _get_keyword(item, "uniqueItems", "boolean"),
            F.size(distinct_elements) < F.size(elements),
        ),
    }
    range_checks = {
        ("minimum", "maximum"): number,
        ("minLength", "maxLength"): F.when(
            json_type == "string", F.char_length(_get_value_as(item, "string"))
        ),
        ("minItems", "maxItems"): F.array_size(elements),
        ("minProperties", "maxProperties"): F.array_size(
            F.map_keys(_get_value_as(item, _OBJECT))
        ),
    }
    for (min_key, max_key), actual in range_checks.items():
        failures |= {
            min_key: _get_keyword(item, min_key, "double") > actual,
            max_key: _get_keyword(item, max_key, "double") < actual,
        }
    return failures


def _get_exclusive_bound(item: Column, keyword: str) -> Column:
    """Return an exclusive bound. In older drafts, ``true`` makes the matching ``minimum`` or ``maximum`` exclusive."""
    keyword_json = F.to_json(_get_keyword(item, keyword, "variant"))
    base_bound = _get_keyword(item, keyword.removeprefix("exclusive").lower(), "double")
    return F.when(keyword_json == "true", base_bound).otherwise(
        keyword_json.try_cast("double")
    )
