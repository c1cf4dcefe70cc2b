"""Strict JSON validation and value extraction.

Spark's variant type supports any number of lookups from a single parse, but rejects some valid JSON: very long
strings, very large or deeply nested values, and duplicate keys. Such input uses the streaming parser instead and is
reparsed for each lookup. Nesting over 1,000 levels or a key over 50,000 characters still fails the job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON path of the parsed value in the result of ``parse_strict_json``.
ROOT = "$[0]"

# Options that disable the JSON reader's size limits.
UNLIMITED_PARSER_OPTIONS = dict.fromkeys(
    ("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)
)
_STRICT_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
} | UNLIMITED_PARSER_OPTIONS

# The parser's key length limit is not configurable.
_OVERLONG_KEY_PATTERN = r'[{,]\s*+"(?:[^"\\]|\\.){50000,}+"\s*+:'


def parse_strict_json(column: str) -> Column:
    """Parse a string column into a variant that ``is_valid_json`` can check for trailing content.

    Spark ignores anything after the first JSON value. To detect this, the input is wrapped in an array with its
    own hash as a sentinel second element, which the input cannot forge.
    """
    return F.try_parse_json(
        F.concat(
            F.lit("["),
            column,
            F.lit(","),
            F.xxhash64(column).cast("string"),
            F.lit("]"),
        )
    )


def is_valid_json(variant_col: str, json_col: str) -> Column:
    """Check that the input was exactly one valid JSON value that fits in a variant. Never returns null."""
    return F.try_variant_get(variant_col, "$[1]", "bigint").eqNullSafe(
        F.xxhash64(json_col)
    )


def object_keys_at(variant_col: str, path: str) -> Column:
    """Return the keys of the object at ``path``, including those with null values, or null if there is no object."""
    return F.map_keys(F.try_variant_get(variant_col, path, "map<string,variant>"))


def type_at(variant_col: Column | str, path: str) -> Column:
    """Return the SQL type name of the value at ``path``."""
    return F.schema_of_variant(F.try_variant_get(variant_col, path, "variant"))


def string_at(variant_col: Column | str, path: str) -> Column:
    """Return the value at ``path`` if it is a JSON string, otherwise null. Other types are not cast."""
    return F.when(
        type_at(variant_col, path) == "STRING",
        F.try_variant_get(variant_col, path, "string"),
    )


def is_valid_json_object(column: str) -> Column:
    """Check that the input is exactly one valid JSON object of any size. Fails the job if this cannot be determined."""
    wrapped_json = F.concat(
        F.lit("["),
        column,
        F.lit(',{"__seal":'),
        F.xxhash64(column).cast("string"),
        F.lit("}]"),
    )
    sentinel = F.get(
        F.from_json(
            wrapped_json, "array<struct<__seal:bigint>>", _STRICT_PARSER_OPTIONS
        ),
        1,
    )["__seal"]
    key_too_long = F.col(column).rlike(_OVERLONG_KEY_PATTERN)
    return (
        F.when(sentinel == F.xxhash64(column), True)
        .when(key_too_long, _raise_parse_error(column))
        .otherwise(False)
    )


def extract_large_json_value(column: Column | str, path: str, sql_type: str) -> Column:
    """Extract the value at a dotted path from valid JSON of any size, or null if missing or not of ``sql_type``."""
    keys = path.split(".")
    schema = "".join(f"struct<`{key}`:" for key in keys) + sql_type + ">" * len(keys)
    value = F.from_json(column, schema, _STRICT_PARSER_OPTIONS)
    for key in keys:
        value = value[key]
    return value


def extract_large_json_keys(column: str, path: str = "") -> Column:
    """Extract keys like ``object_keys_at``, from a valid JSON object of any size, at a dotted path or the root."""
    map_type = "map<string,string>"
    root_map = F.coalesce(
        F.from_json(column, map_type, _STRICT_PARSER_OPTIONS),
        _raise_parse_error(column),
    )
    return F.array_distinct(
        F.map_keys(
            extract_large_json_value(column, path, map_type) if path else root_map
        )
    )


def _raise_parse_error(column: str) -> Column:
    return F.raise_error(
        F.concat(
            F.lit("JSON too deep, or with a name too long to parse: "),
            F.left(column, F.lit(200)),
        )
    )
