"""Parse JSON while preserving the original formatting of numeric literals.

Spark's parsers turn ``7.0`` into ``7`` or ``12.50`` into ``12.5``, which would change IDs and alter
the raw data stored in bronze. Numbers and booleans are therefore quoted before parsing. If the JSON
will be serialized again, they are also tagged so that the added quotes can be removed.
"""

from __future__ import annotations

import secrets
from collections.abc import Sequence

# Generated randomly per process to avoid collisions with source data. It never appears in the output.
_TAG = f"~{secrets.token_hex(8)}~"
_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'maxStringLen', '2147483647')"

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_UNQUOTED_VALUE_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+|true|false"
_NEXT_UNQUOTED_VALUE_PATTERN = (
    rf'\G((?:[^-"\dtf]++|{_STRING_PATTERN})*+)({_UNQUOTED_VALUE_PATTERN})(?!\s*+:)'
)


def _quote_scalars(text: str, tag: str = "") -> str:
    return (
        f"""regexp_replace({text}, r'{_NEXT_UNQUOTED_VALUE_PATTERN}', '$1"{tag}$2"')"""
    )


def parse_object(text: str, schema_ddl: str) -> str:
    """Parse a single JSON object into a struct with the fields in ``schema_ddl``; any other input yields null.

    Several times faster than :func:`parse_document`. Read its string fields with :func:`scalar_or_null`. The
    expression is a single-row generator, which prevents Catalyst from inlining it into downstream filters.
    """
    lossless_json = (
        rf"IF({text} RLIKE r':\s*+-?\d++[.eE]', {_quote_scalars(text)}, {text})"
    )
    # Spark's parser ignores trailing content, so require a sentinel object to directly follow the input.
    wrapped = f"""concat('[', {lossless_json}, ',{{"{_TAG}":true}}]')"""
    objects = f"from_json({wrapped}, 'ARRAY<STRUCT<{schema_ddl}, `{_TAG}` BOOLEAN>>', {_STRICT_JSON_OPTIONS})"
    return f"explode(transform(array({objects}), two -> IF(size(two) = 2 AND get(two, 1).`{_TAG}`, two[0], NULL)))"


def parse_records(text: str) -> str:
    """Parse a JSON array or a single object into an array of variants; any other input yields null.

    Each record is a separate variant, so Spark's variant size limit does not apply to the whole
    input. All scalars remain strings until :func:`restore_json_literals` is applied.
    """
    is_object = rf"{text} RLIKE r'^\s*+\{{'"
    open_bracket, close_bracket = (
        f"IF({is_object}, '{bracket}', '')" for bracket in "[]"
    )
    wrapped = f"""concat('[', {open_bracket}, {_quote_scalars(text, _TAG)}, {close_bracket}, ',["{_TAG}"]]')"""
    arrays = f"from_json({wrapped}, 'ARRAY<ARRAY<VARIANT>>', {_STRICT_JSON_OPTIONS})"
    is_fully_parsed = (
        f"size(two) = 2 AND try_cast(get(get(two, 1), 0) AS STRING) = '{_TAG}'"
    )
    return f"transform(array({arrays}), two -> IF({is_fully_parsed}, two[0], NULL))[0]"


def scalar_or_null(field: str, text: str, *paths: str) -> str:
    """Return a string ``field`` from :func:`parse_object`, or null if it was an array or object.

    Arrays and objects are parsed as JSON strings, so a field starting with a bracket is re-read from ``text``.
    """
    return f"IF(left({field}, 1) IN ('[', '{{'), {member_text(f'try_parse_json({text})', *paths)}, {field})"


def parse_document(text: str) -> str:
    """Parse a JSON value into a variant whose scalars are all strings; invalid JSON yields null.

    Spark's parser stops after the first value, so the input is wrapped to make any trailing
    content a syntax error.
    """
    wrapped = f"""concat('{{"a":[[{{"b":', {_quote_scalars(text)}, '}}]]}}')"""
    return f"try_variant_get(try_parse_json({wrapped}), '$.a[0][0].b')"


def scalar_text(value: str) -> str:
    """Cast a parsed scalar to a string. JSON null, arrays and objects have no binary form and yield null."""
    return f"CAST(try_cast({value} AS BINARY) AS STRING)"


def scalar_members(document: str, field_names: Sequence[str]) -> str:
    """Extract multiple fields in one cast, as a struct of their :func:`scalar_text` values in binary form."""
    return f"try_cast({document} AS STRUCT<{', '.join(f'{name} BINARY' for name in field_names)}>)"


def member_text(document: str, *paths: str) -> str:
    """Return the string value at the first dotted path that exists in the document."""
    candidates = ", ".join(f"try_variant_get({document}, '$.{path}')" for path in paths)
    return scalar_text(f"coalesce({candidates})")


def strip_tag(text: str) -> str:
    """Remove the tag from a scalar in a record returned by :func:`parse_records`."""
    return f"replace({text}, '{_TAG}')"


def restore_json_literals(tagged_json: str) -> str:
    """Restore the original number and boolean literals in a tagged record's ``to_json`` output."""
    return rf"""regexp_replace({tagged_json}, r'"{_TAG}([-+.\w]++)"', '$1')"""


def json_type_name(tagged_json: str) -> str:
    """Return the JSON type of a value in a tagged record from its ``to_json`` output, or null for JSON null."""
    return f"""CASE
        WHEN {tagged_json} IN ('"{_TAG}true"', '"{_TAG}false"') THEN 'boolean'
        WHEN startswith({tagged_json}, '"{_TAG}') THEN 'number'
        ELSE map('"', 'string', '[', 'array', '{{', 'object')[left({tagged_json}, 1)]
    END"""


def content_checksum(tagged_json: str) -> str:
    """Hash a record's ``to_json`` output with SHA-256, ignoring key order, whitespace, escapes and number format.

    Numbers with a fraction or exponent are compared by exact value and never equal integer literals.
    """
    float_pattern = rf'"{_TAG}(-?\d++[.eE][-+\deE]++)"'
    masked_json = f"regexp_replace({tagged_json}, r'{float_pattern}', '0.0')"
    masked_json = (
        rf"""regexp_replace({masked_json}, r'"{_TAG}(?:-(?=0"))?([-\w]++)"', '$1')"""
    )
    floats = f"transform(regexp_extract_all({tagged_json}, r'{float_pattern}', 1), number -> {_canonicalize_number('number')})"
    return f"sha2(concat_ws(' ', {masked_json}, {floats}), 256)"


def _canonicalize_number(number: str) -> str:
    """Normalize a numeric literal to the canonical form ``[-].<significant digits>e<exponent>``, or ``0``."""
    mantissa = f"substring_index(lower({number}), 'e', 1)"
    exponent = (
        f"try_cast(split_part(concat(lower({number}), 'e0'), 'e', 2) AS DECIMAL(30,0))"
    )
    digits = f"trim(LEADING '-0' FROM replace({mantissa}, '.'))"
    power = f"{exponent} + length({digits}) - length(split_part({mantissa}, '.', 2))"
    canonical = f"concat(IF(startswith({number}, '-'), '-.', '.'), trim(TRAILING '0' FROM {digits}), 'e', {power})"
    return f"IF({digits} = '', '0', coalesce({canonical}, {number}))"
