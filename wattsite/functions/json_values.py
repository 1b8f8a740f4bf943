"""Parse JSON with an unknown schema, one nesting level at a time.

``from_json`` with string leaves preserves member order and duplicate keys, but cannot distinguish
``12`` from ``"12"``. ``parse_document`` therefore prefixes every string with a marker before parsing.
In this module, a *value* is a string column whose first character identifies its JSON type.
JSON null maps to SQL null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_keys,
    map_values,
    nullif,
    regexp_replace,
    reverse,
    rint,
    size,
    substr,
    transform,
    try_element_at,
    when,
    xxhash64,
)

_STRING_MARKER = "~"
_REST_OF_STRING = r'(?s)((?:[^"\\]++|\\.)*+")'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_document(text: Column) -> Column:
    """Parse text into a map like ``parse_object``, or return null unless it is exactly one valid JSON value.

    A non-object value becomes a single entry that no key lookup matches. The parser ignores trailing
    content after a complete value, so the text is wrapped as the first of two array elements. The
    second is a sentinel containing the text's hash, which confirms that all input was consumed.
    """
    digest = xxhash64(text).cast("string")
    root_is_object = text.rlike(r"\A\s*+\{")
    marked = regexp_replace(text, f'"{_REST_OF_STRING}', f'"{_STRING_MARKER}$1')
    prefix = when(root_is_object, "[").otherwise('[{"":')
    suffix = when(root_is_object, "").otherwise("}")
    wrapped = concat(prefix, marked, suffix, lit(',{"":"'), digest, lit('"}]'))

    def is_fully_parsed(items: Column) -> Column:
        has_sentinel = (size(items) == 2) & (
            try_element_at(get(items, 1), lit("")) == digest
        )
        return has_sentinel & (root_is_object | (size(get(items, 0)) == 1))

    return get(
        get(
            F.filter(
                array(
                    from_json(
                        wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS
                    )
                ),
                is_fully_parsed,
            ),
            0,
        ),
        0,
    )


def is_object(value: Column) -> Column:
    return value.startswith("{")


def is_array(value: Column) -> Column:
    return value.startswith("[")


def parse_array(value: Column) -> Column:
    """Parse a JSON array into an array of values, or return null for other types."""
    return from_json(when(is_array(value), value), "array<string>")


def parse_object(value: Column) -> Column:
    """Parse a JSON object into a map with marker-prefixed keys, or return null for other types."""
    return from_json(when(is_object(value), value), "map<string,string>")


def last_index(items: Column, item: Column) -> Column:
    """Return the zero-based index of an item's last occurrence in an array, or null if absent."""
    return size(items) - nullif(
        array_position(reverse(items), item).cast("int"), lit(0)
    )


def get_member(object_members: Column, key: Column | str) -> Column:
    """Look up a key, given as a marker-prefixed column or a plain ``str``. For duplicate keys, use the last."""
    key = lit(_STRING_MARKER + key) if isinstance(key, str) else key
    return get(map_values(object_members), last_index(map_keys(object_members), key))


def get_member_values(object_members: Column, keys: Column) -> Column:
    """Return the ``get_member`` result for each key. The keys must be distinct."""
    per_key_values = transform(keys, lambda key: get_member(object_members, key))
    return when(map_keys(object_members) == keys, map_values(object_members)).otherwise(
        per_key_values
    )


def as_string(value: Column) -> Column:
    """Return the unescaped content of a JSON string, or null for other types."""
    return when(value.startswith(_STRING_MARKER), substr(value, lit(2)))


def as_text(value: Column) -> Column:
    """Return a JSON string or boolean as text, or null for other types."""
    return when(value.isin("true", "false"), value).otherwise(as_string(value))


def as_number(value: Column) -> Column:
    """Cast a JSON number to double, or return null for other types, which all sort at or after ``[``."""
    return when(value < "[", value.try_cast("double"))


def as_integer(value: Column) -> Column:
    """Cast a JSON number with no fractional part to int, or return null for any other value."""
    number = as_number(value)
    return when(number == rint(number), number.try_cast("int"))


def as_display_text(value: Column) -> Column:
    """Format a value for display: strings as their content, other types as JSON without markers."""
    nested_json = when(
        is_object(value) | is_array(value),
        regexp_replace(value, f'"{_STRING_MARKER}?{_REST_OF_STRING}', '"$1'),
    )
    return coalesce(as_string(value), nested_json, value)
