"""Validate JSON values against per-row JSON Schemas using built-in Spark functions.

The boolean schemas ``true`` and ``false`` and the following keywords are supported at any depth:

* Any value: ``type``, ``enum``, ``const``, ``allOf``, ``anyOf``, ``oneOf``, ``not``, and a ``$ref``
  to a named part of the same schema, which may be recursive.
* Numbers: ``minimum``, ``maximum``, their exclusive forms, and ``multipleOf``.
* Strings: ``minLength``, ``maxLength`` and ``pattern``, which must be a Java regular expression.
* Arrays: ``items``, ``minItems``, ``maxItems`` and ``uniqueItems``.
* Objects: ``properties``, ``additionalProperties``, ``required``, ``minProperties`` and
  ``maxProperties``.

Any other constraint that applies to a value is reported as unchecked rather than silently ignored.
"""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

_OBJECT_TYPE = "MAP<STRING, VARIANT>"
_ARRAY_TYPE = "ARRAY<VARIANT>"
_DECIMAL_TYPE = "DECIMAL(38, 18)"

# A finding is a violation in its scope unless the number of valid branches in ``options`` is
# between ``least`` and ``most``. Each combinator branch has its own scope.
_FINDINGS_TYPE = "ARRAY<STRUCT<scope: BIGINT, text: STRING, options: ARRAY<BIGINT>, least: INT, most: INT>>"
_ROOT_SCOPE = 0

# JSON type by first character of the serialized value. Any other character indicates a number.
_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}

# Each combinator's error code and its minimum and maximum number of valid branches.
_COMBINATORS = {
    "anyOf": ("no_option_fits", 1, 2**31 - 1),
    "oneOf": ("not_exactly_one_fits", 1, 1),
    "not": ("not_allowed", 0, 0),
}

# Most schemas use none of these keywords and therefore have no child nodes.
_APPLICATOR_KEYWORDS = (
    "properties",
    "additionalProperties",
    "items",
    "allOf",
    "$ref",
    *_COMBINATORS,
)

_UNSUPPORTED_KEYWORDS = (
    "$dynamicRef",
    "contains",
    "dependencies",
    "dependentRequired",
    "dependentSchemas",
    "if",
    "patternProperties",
    "prefixItems",
    "propertyNames",
    "unevaluatedItems",
    "unevaluatedProperties",
)


def find_schema_violations(value: Column, schema: Column) -> Column:
    """Validate the variant ``value`` and return an array of messages like ``wrong_type $.a[0]``.

    Pairs of a nested value and its subschema are traversed breadth-first. A null schema accepts
    any value.
    """

    def visit_level(state: Column, _: Column) -> Column:
        nodes = state["nodes"]
        findings = F.flatten(F.transform(nodes, partial(_validate_node, schema)))
        parents = F.filter(nodes, partial(_has_any_keyword, _APPLICATOR_KEYWORDS))
        children = F.flatten(F.transform(parents, partial(_expand_children, schema)))
        next_state = _build_state(children, F.concat(state["found"], findings))
        return F.when(F.size(nodes) > 0, next_state).otherwise(state)

    def count_containers(variant: Column) -> Column:
        return F.regexp_count(F.to_json(variant), F.lit(r"[\[{]"))

    # With $ref, the whole schema can apply again at each nesting level of the value.
    n_passes = F.when(
        F.to_json(schema).contains('"$ref"'), count_containers(value) + 1
    ).otherwise(1)
    levels = F.sequence(
        F.lit(0), F.coalesce(count_containers(schema) * n_passes, F.lit(0))
    )
    root = _build_node(F.lit("$"), value, schema, F.lit(_ROOT_SCOPE).cast("long"))
    initial_state = _build_state(F.array(root), F.array().cast(_FINDINGS_TYPE))
    return F.aggregate(
        levels,
        initial_state,
        visit_level,
        lambda state: _resolve_combinators(state["found"]),
    )


def _build_state(nodes: Column, findings: Column) -> Column:
    return F.struct(nodes.alias("nodes"), findings.alias("found"))


def _build_node(
    path: Column,
    value: Column,
    schema: Column,
    scope: Column,
    visited_refs: Column | None = None,
) -> Column:
    """Build a node holding a value, its schema keywords and the references visited at this value."""
    reject_all = F.create_map(F.lit("not"), F.lit(True).cast("variant"))
    keywords = F.coalesce(
        schema.try_cast(_OBJECT_TYPE), F.when(F.to_json(schema) == "false", reject_all)
    )
    return F.struct(
        path.alias("path"),
        value.alias("value"),
        keywords.alias("keywords"),
        scope.alias("scope"),
        (
            F.array().cast("ARRAY<STRING>") if visited_refs is None else visited_refs
        ).alias("followed"),
    )


def _has_any_keyword(keywords: Iterable[str], node: Column) -> Column:
    return F.exists(
        F.map_keys(node["keywords"]), lambda keyword: keyword.isin(*keywords)
    )


def _empty_if_null(items: Column) -> Column:
    return F.coalesce(items, F.array())


def _expand_children(root: Column, node: Column) -> Column:
    """Return child nodes for properties, array items and subschemas applied to the same value."""
    path, value, keywords, scope = (
        node[name] for name in ("path", "value", "keywords", "scope")
    )

    def expand_properties(properties: Column) -> Column:
        def build_property_node(entry: Column) -> Column:
            schema = F.coalesce(
                properties[entry["key"]], keywords["additionalProperties"]
            )
            return _build_node(
                F.concat_ws(".", path, entry["key"]), entry["value"], schema, scope
            )

        return F.transform(
            F.map_entries(value.try_cast(_OBJECT_TYPE)), build_property_node
        )

    def build_item_node(item: Column, index: Column) -> Column:
        return _build_node(
            F.concat(path, F.lit("["), index, F.lit("]")),
            item,
            keywords["items"],
            scope,
        )

    def build_all_of_node(schema: Column) -> Column:
        return _build_node(path, value, schema, scope, node["followed"])

    pointer = keywords["$ref"].try_cast("string")
    visited_refs = F.array_append(node["followed"], pointer)
    ref_node = _build_node(
        path, value, _resolve_pointer(root, pointer), scope, visited_refs
    )
    groups = (
        F.flatten(
            F.transform(
                F.array(keywords["properties"].try_cast(_OBJECT_TYPE)),
                expand_properties,
            )
        ),
        F.transform(value.try_cast(_ARRAY_TYPE), build_item_node),
        F.transform(keywords["allOf"].try_cast(_ARRAY_TYPE), build_all_of_node),
        F.when(~F.array_contains(node["followed"], pointer), F.array(ref_node)),
        *(_expand_combinator(node, combinator) for combinator in _COMBINATORS),
    )
    return F.filter(
        F.concat(*map(_empty_if_null, groups)),
        lambda child: child["keywords"].isNotNull(),
    )


def _resolve_pointer(root: Column, pointer: Column) -> Column:
    """Resolve a JSON Pointer like ``#/$defs/point`` to a subschema, or null if there is none."""

    def resolve_token(schema: Column, token: Column) -> Column:
        token = F.replace(
            F.replace(token, F.lit("~1"), F.lit("/")), F.lit("~0"), F.lit("~")
        )
        return schema.try_cast(_OBJECT_TYPE)[token]

    tokens = F.regexp_extract_all(pointer, F.lit("/([^/]*)"))
    return F.when(pointer.rlike("^#(/|$)"), F.aggregate(tokens, root, resolve_token))


def _expand_combinator(node: Column, combinator: str) -> Column:
    """Return one node per combinator branch, each with its own scope."""

    def build_branch_node(schema: Column, index: Column) -> Column:
        scope = F.xxhash64(
            node["scope"], index, F.to_json(schema), F.to_json(node["value"])
        )
        return _build_node(node["path"], node["value"], schema, scope, node["followed"])

    constraint = node["keywords"][combinator]
    schemas = (
        F.array_compact(F.array(constraint))
        if combinator == "not"
        else constraint.try_cast(_ARRAY_TYPE)
    )
    return F.transform(schemas, build_branch_node)


def _validate_node(root: Column, node: Column) -> Column:
    """Return a node's own violations and the deferred combinator checks on its children."""

    def build_finding(
        message: Column, branches: Column, min_valid: int, max_valid: int
    ) -> Column:
        fields = (
            node["scope"].alias("scope"),
            message.alias("text"),
            branches.alias("options"),
        )
        return F.struct(
            *fields, F.lit(min_valid).alias("least"), F.lit(max_valid).alias("most")
        )

    def validate_entry(entry: Column) -> Column:
        return _validate_keyword(
            root, node["path"], node["value"], entry["key"], entry["value"]
        )

    messages = F.flatten(F.transform(F.map_entries(node["keywords"]), validate_entry))
    violations = F.transform(
        messages,
        lambda message: build_finding(message, F.array().cast("ARRAY<BIGINT>"), 1, 1),
    )
    deferred_checks = []
    for combinator, (error_code, min_valid, max_valid) in _COMBINATORS.items():
        message = F.concat_ws(" ", F.lit(error_code), node["path"])
        check = build_finding(
            message, _expand_combinator(node, combinator)["scope"], min_valid, max_valid
        )
        deferred_checks.append(F.when(node["keywords"][combinator].isNotNull(), check))
    findings = F.concat(violations, F.array_compact(F.array(*deferred_checks)))
    return F.when(_has_any_keyword(_COMBINATORS, node), findings).otherwise(
        _empty_if_null(violations)
    )


def _validate_keyword(
    root: Column, path: Column, value: Column, keyword: Column, constraint: Column
) -> Column:
    """Validate a value against one schema keyword and return the violation messages."""
    # Spark creates a new cast for every scalar variant, so using the serialized JSON is cheaper.
    value_json = F.to_json(value)
    constraint_json = F.to_json(constraint)
    type_map = F.map_from_arrays(
        F.lit(list(_TYPE_BY_FIRST_CHAR)), F.lit(list(_TYPE_BY_FIRST_CHAR.values()))
    )
    json_type = F.coalesce(type_map[F.substring(value_json, 1, 1)], F.lit("number"))
    number, decimal = (
        F.when(json_type == "number", value_json.try_cast(dtype))
        for dtype in ("double", _DECIMAL_TYPE)
    )
    string = F.when(json_type == "string", value.try_cast("string"))
    items = F.transform(value.try_cast(_ARRAY_TYPE), lambda item: F.to_json(item))
    keys = F.map_keys(value.try_cast(_OBJECT_TYPE))

    bound = constraint_json.try_cast("double")
    constraint_str = constraint.try_cast("string")
    matches_type = constraint_json.contains(F.concat(F.lit('"'), json_type, F.lit('"')))
    matches_type |= constraint_json.contains('"integer"') & (number % 1).eqNullSafe(0)
    constraint_items = F.transform(
        constraint.try_cast(_ARRAY_TYPE), lambda item: F.to_json(item)
    )
    has_duplicates = F.size(F.array_distinct(items)) < F.size(items)
    checks = {
        "type": ("wrong_type", ~matches_type),
        "enum": ("not_in_enum", ~F.array_contains(constraint_items, value_json)),
        "const": ("not_in_enum", constraint_json != value_json),
        "minimum": ("too_small", number < bound),
        "maximum": ("too_large", number > bound),
        "exclusiveMinimum": ("too_small", number <= bound),
        "exclusiveMaximum": ("too_large", number >= bound),
        "multipleOf": (
            "not_a_multiple",
            F.try_mod(decimal, constraint.try_cast(_DECIMAL_TYPE)) != 0,
        ),
        "minLength": ("too_short", F.length(string) < bound),
        "maxLength": ("too_long", F.length(string) > bound),
        "pattern": ("pattern_mismatch", ~F.regexp_like(string, constraint_str)),
        "minItems": ("too_short", F.array_size(items) < bound),
        "maxItems": ("too_long", F.array_size(items) > bound),
        "uniqueItems": ("repeated_items", (constraint_json == "true") & has_duplicates),
        "minProperties": ("too_short", F.array_size(keys) < bound),
        "maxProperties": ("too_long", F.array_size(keys) > bound),
        "items": ("unchecked_items", constraint_items.isNotNull()),
        "$ref": ("unchecked_$ref", _resolve_pointer(root, constraint_str).isNull()),
    }
    error_code = F.when(
        keyword.isin(*_UNSUPPORTED_KEYWORDS), F.concat(F.lit("unchecked_"), keyword)
    )
    for check_keyword, (code, is_violated) in checks.items():
        error_code = error_code.when(
            keyword == check_keyword, F.when(is_violated, code)
        )

    missing_keys = F.filter(
        constraint.try_cast("ARRAY<STRING>"), lambda key: ~F.array_contains(keys, key)
    )
    missing_messages = F.transform(
        missing_keys, lambda key: F.format_string("missing %s.%s", path, key)
    )
    messages = F.array_compact(F.array(F.concat(error_code, F.lit(" "), path)))
    return F.when(keyword == "required", _empty_if_null(missing_messages)).otherwise(
        messages
    )


def _resolve_combinators(findings: Column) -> Column:
    """Evaluate combinators bottom-up and return the violation messages in the root scope."""

    def resolve_finding(violations: Column, finding: Column) -> Column:
        n_valid = F.size(F.array_except(finding["options"], violations["scope"]))
        is_satisfied = n_valid.between(finding["least"], finding["most"])
        return F.when(is_satisfied, violations).otherwise(
            F.concat(F.array(finding), violations)
        )

    violations = F.aggregate(
        F.reverse(findings), F.array().cast(_FINDINGS_TYPE), resolve_finding
    )
    return F.filter(violations, lambda violation: violation["scope"] == _ROOT_SCOPE)[
        "text"
    ]
