import json
import random

from pyspark.sql import functions as F

from ovenbook.llm.json_schema import parse_strict_json, violations
from ovenbook.sources.literals import create_literal_df

NUMBER = {"type": "number"}
TEXT = {"type": "string"}


def collect_violations(spark, cases) -> list[list[str]]:
    rows = [(json.dumps(schema), json.dumps(value)) for schema, value, *_ in cases]
    df = create_literal_df(spark, rows, "schema string, text string").withColumn(
        "value", parse_strict_json(F.col("text"))
    )
    return [
        errors
        for (errors,) in df.select(
            violations(F.col("value"), F.col("schema"))
        ).collect()
    ]


def test_validates_keywords_and_refs(spark):
    node_schema = {
        "required": ["name"],
        "properties": {"parts": {"items": {"$ref": "#/$defs/a~1b"}}},
    }
    tree_schema, nested_value = {
        "$defs": {"a/b": node_schema},
        "$ref": "#/$defs/a~1b",
    }, {}
    for _ in range(30):
        nested_value = {"name": "x", "parts": [nested_value]}
    nullable_schema = {"properties": {"note": {"anyOf": [TEXT, {"type": "null"}]}}}
    cases = [
        (tree_schema, {"name": "x", "parts": [{"name": "y"}]}, []),
        (tree_schema, nested_value, ["$" + ".parts[0]" * 30 + ".name: required"]),
        (
            {"prefixItems": [TEXT, {"$ref": "#/prefixItems/0"}], "items": NUMBER},
            ["a", 1, 2],
            ["$[1]: type"],
        ),
        ({"$ref": "#/$defs/missing"}, 1, ["$: $ref"]),
        ({"$ref": "other.json"}, 1, ["$: $ref"]),
        ({"allOf": [{"$ref": "#"}, {"$ref": "#"}]}, 1, ["$: $ref"]),
        (nullable_schema, {"note": None}, []),
        (nullable_schema, {"note": 1}, ["$.note: anyOf"]),
        ({"oneOf": [NUMBER, NUMBER]}, 1, ["$: oneOf"]),
        ({"not": TEXT}, "a", ["$: not"]),
        ({"const": {"b": 1, "a": None}}, {"a": None, "b": 1.0}, []),
        ({"const": None}, 0, ["$: const"]),
        (
            {"exclusiveMinimum": 0, "exclusiveMaximum": 0},
            0,
            ["$: exclusiveMaximum", "$: exclusiveMinimum"],
        ),
        ({"minimum": 5, "exclusiveMinimum": True}, 5, ["$: exclusiveMinimum"]),
        ({"minimum": 0, "exclusiveMinimum": False}, 0, []),
        ({"items": {"multipleOf": 0.01}}, [0.07, 0.075, "0.075"], ["$[1]: multipleOf"]),
        ({"multipleOf": 0}, 3, []),
        (
            {"uniqueItems": True},
            [{"a": 1, "b": 2}, {"b": 2, "a": 1}],
            ["$: uniqueItems"],
        ),
        ({"uniqueItems": True}, [1, "1"], []),
        (
            {"minProperties": 2, "maxProperties": 0},
            {"a": 1},
            ["$: maxProperties", "$: minProperties"],
        ),
        (
            {"patternProperties": {"(": TEXT}, "additionalProperties": False},
            {"a": 1},
            [],
        ),
    ]
    assert collect_violations(spark, cases) == [errors for *_, errors in cases]


def is_valid(schema, value) -> bool:
    if isinstance(schema, bool):
        return schema
    validators = {
        "const": lambda constant: value == constant,
        "items": lambda subschema: not isinstance(value, list)
        or all(is_valid(subschema, item) for item in value),
        "not": lambda subschema: not is_valid(subschema, value),
        "allOf": lambda subschemas: all(
            is_valid(subschema, value) for subschema in subschemas
        ),
        "anyOf": lambda subschemas: any(
            is_valid(subschema, value) for subschema in subschemas
        ),
        "oneOf": lambda subschemas: sum(
            is_valid(subschema, value) for subschema in subschemas
        )
        == 1,
    }
    return all(
        validators[keyword](constraint) for keyword, constraint in schema.items()
    )


def test_nested_combinators_match_recursive_reference(spark):
    rng = random.Random(1)
    values = [0, 1, None, [], [0], [0, 1], [[1], 0]]

    def generate_schema(depth: int):
        if not depth:
            return rng.choice([True, False, *({"const": value} for value in values)])
        keywords = rng.sample(
            ["items", "not", "allOf", "anyOf", "oneOf"], rng.randint(1, 2)
        )
        subschemas = {
            keyword: [generate_schema(depth - 1) for _ in range(rng.randint(1, 3))]
            for keyword in keywords
        }
        return {
            keyword: schemas if keyword.endswith("Of") else schemas[0]
            for keyword, schemas in subschemas.items()
        }

    cases = [
        (generate_schema(rng.randint(1, 4)), rng.choice(values)) for _ in range(500)
    ]
    expected = [is_valid(*case) for case in cases]
    assert 100 < sum(expected) < 400
    assert [not errors for errors in collect_violations(spark, cases)] == expected
