"""Wire format serialization: encode CSV lines as JSON payloads and decode payloads into typed readings."""

from pyspark.sql import DataFrame

from airsift.functions import sql_string_list
from airsift.functions.cells import is_blank, is_decimal_number, split_cells
from airsift.schema import COLUMN_BY_WIRE_KEY, NUMBER_KEYS, TEXT_KEYS, WIRE_KEYS

_JSON_OPTIONS = (
    "map('columnNameOfCorruptRecord', '_corrupt', 'allowSingleQuotes', 'false')"
)
_JSON_NUMBER = r"^-?(?:0|[1-9]\d{0,17})(?:\.\d{1,18})?\z"
_ANY_JSON_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+"?)'

# Token forms of NaN and +/-Infinity: unquoted literals are returned in quotes, and strings are prefixed with ~.
_NON_FINITE_TOKENS = (
    '"NaN"',
    '"Infinity"',
    '"-Infinity"',
    "~NaN",
    "~Infinity",
    "~-Infinity",
)


def _json_string(expr: str) -> str:
    return f"trim(BOTH '[]' FROM to_json(array({expr})))"


def header_fields(header_line: str) -> str:
    """Return SQL for the CSV header metadata used by :func:`encode_json`. Duplicate names keep their first occurrence."""
    names = split_cells(header_line)
    entry = f"named_struct('key', {_json_string('name')}, 'is_number', name IN ({sql_string_list(NUMBER_KEYS)}))"
    return f"transform({names}, (name, place) -> IF(array_position({names}, name) = place + 1, {entry}, NULL))"


def encode_json(lines_df: DataFrame) -> DataFrame:
    """Replace ``line_text`` and ``header`` (see :func:`header_fields`) with ``payload``, a UTF-8 JSON object.

    Header names become the JSON keys. Blank cells and invalid values in numeric columns become null. Cells with no
    corresponding header column are dropped.
    """
    value_expr = f"""
        CASE
            WHEN NOT field.is_number THEN IF({is_blank('cell')}, 'null', {_json_string('cell')})
            WHEN cell RLIKE r'{_JSON_NUMBER}' THEN cell
            WHEN {is_decimal_number('cell')} THEN CAST(try_cast(cell AS DOUBLE) AS STRING)
            ELSE 'null'
        END"""
    members_expr = f"zip_with(header, {split_cells('line_text')}, (field, cell) -> concat(field.key, ':', {value_expr}))"
    payload_expr = (
        f"CAST(concat('{{', array_join({members_expr}, ','), '}}') AS BINARY)"
    )
    return lines_df.selectExpr(
        "* EXCEPT (line_text, header)", f"{payload_expr} AS payload"
    )


def decode_payload(messages_df: DataFrame) -> DataFrame:
    """Replace the binary ``payload`` with ``text``, which is null if the bytes are not valid UTF-8."""
    return messages_df.selectExpr(
        "* EXCEPT (payload)", "try_validate_utf8(CAST(payload AS STRING)) AS text"
    )


def json_keys(json_expr: str) -> str:
    """Return SQL for the distinct top-level JSON keys, which are null unless the input is one complete JSON object."""
    return f"array_distinct(map_keys(from_json({json_expr}, 'map<string, string>', {_JSON_OPTIONS})))"


def is_valid_json_object(payload: str) -> str:
    """Return a SQL predicate that checks whether a binary payload is one complete UTF-8 JSON object."""
    return f"({json_keys(f'try_validate_utf8(CAST({payload} AS STRING))')} IS NOT NULL)"


def json_members(payload: str) -> str:
    """Return SQL for a binary payload's top-level members, in order, as structs of ``key`` and ``json`` value.

    The result is null for an unreadable payload. Values are tokenized as in :func:`parse_json`, then reserialized.
    """
    json_expr = f"try_validate_utf8(CAST({payload} AS STRING))"
    token = "member.value"
    value_expr = f"""
        CASE
            WHEN startswith({token}, '~') THEN {_json_string(f'substr({token}, 2)')}
            WHEN startswith({token}, '"') OR {_is_number(token)} THEN trim(BOTH '"' FROM as_sent)
            ELSE coalesce(regexp_replace({token}, r'"~{_JSON_STRING[1:]}', '"$1'), 'null')
        END"""
    members_expr = f"map_entries(from_json({_prefix_json_strings(json_expr)}, 'map<string, string>', {_JSON_OPTIONS}))"
    raw_values_expr = f"map_values(from_json({_quote_json_numbers(json_expr)}, 'map<string, string>', {_JSON_OPTIONS}))"
    entry = f"named_struct('key', substr(member.key, 2), 'json', {value_expr})"
    return f"zip_with({members_expr}, {raw_values_expr}, (member, as_sent) -> {entry})"


def _prefix_json_strings(json_expr: str) -> str:
    """Return SQL that prefixes every JSON string with ``~`` to distinguish it from other types when parsed as text."""
    return f"""regexp_replace({json_expr}, r'{_JSON_STRING}', '"~$1')"""


def _quote_json_numbers(json_expr: str) -> str:
    """Return SQL that quotes every JSON number, so parsing as text does not normalize 1.50 to 1.5 or 1e2 to 100.0."""
    return rf"""regexp_replace({json_expr}, r'"((?:[^"\\]++|\\.)*+)"?|({_ANY_JSON_NUMBER})', '"$1$2"')"""


def _mark_numeric_text_fields(prefixed_json: str) -> str:
    """Return SQL that turns numbers in text fields into tokens with a leading quote, like an unquoted Infinity."""
    member_pattern = rf'("~(?:{"|".join(TEXT_KEYS)})"\s*:\s*)({_ANY_JSON_NUMBER})'
    return rf"""regexp_replace({prefixed_json}, r'{member_pattern}', r'$1"\\"$2"')"""


def _is_number(expr: str) -> str:
    return rf"{expr} RLIKE r'^{_ANY_JSON_NUMBER}\z'"


def parse_json(messages_df: DataFrame) -> DataFrame:
    """Replace ``text`` with a ``record`` struct of ``parse_status`` (ok, mistyped or unreadable) and the 28 reading columns.

    A single typed parse handles almost every message, but cannot distinguish a mistyped field from malformed JSON, an
    unquoted NaN from a quoted name, or Infinity from "INF". The few ambiguous messages are reparsed as tokens: every
    string is prefixed with ``~`` and every value is read as text. Numbers in text fields keep their original formatting.
    """
    typed_schema = ", ".join(
        f"{key} {'STRING' if key in TEXT_KEYS else 'DOUBLE'}" for key in WIRE_KEYS
    )
    token_schema = ", ".join(f"`~{key}` STRING" for key in WIRE_KEYS)
    needs_reparse = " OR ".join(
        [
            "typed._corrupt IS NOT NULL",
            *(f"""startswith(typed.{key}, '"')""" for key in TEXT_KEYS),
            *(_is_number(f"typed.{key}") for key in TEXT_KEYS),
            f"double('Infinity') IN ({', '.join(f'abs(typed.{key})' for key in NUMBER_KEYS)})",
        ]
    )
    marked_json = _mark_numeric_text_fields(_prefix_json_strings("text"))
    tokens_expr = (
        f"from_json({marked_json}, '{token_schema}, _corrupt STRING', {_JSON_OPTIONS})"
    )
    number_tokens = f"array({', '.join(f'tokens.`~{key}`' for key in NUMBER_KEYS)})"
    normalized_token = f"""IF(token IN ({sql_string_list(_NON_FINITE_TOKENS)}), trim(BOTH '"~' FROM token), token)"""
    numbers_expr = (
        f"transform({number_tokens}, token -> try_cast({normalized_token} AS DOUBLE))"
    )
    status_expr = f"""
        CASE
            WHEN typed IS NULL OR tokens._corrupt IS NOT NULL THEN 'unreadable'
            WHEN tokens IS NULL THEN 'ok'
            WHEN size(array_compact(numbers)) < size(array_compact({number_tokens})) THEN 'mistyped'
            ELSE 'ok'
        END"""
    fields = [
        f"{_text(key) if key in TEXT_KEYS else _number(key)} AS {column}"
        for key, column in COLUMN_BY_WIRE_KEY.items()
    ]
    record_expr = f"struct({status_expr} AS parse_status, {', '.join(fields)})"
    return (
        messages_df.selectExpr(
            "*",
            f"from_json(text, '{typed_schema}, _corrupt STRING', {_JSON_OPTIONS}) AS typed",
        )
        .selectExpr("*", f"IF({needs_reparse}, {tokens_expr}, NULL) AS tokens")
        .selectExpr(
            "*",
            f"IF(tokens IS NOT NULL AND tokens._corrupt IS NULL, {numbers_expr}, NULL) AS numbers",
        )
        .selectExpr(
            "* EXCEPT (text, typed, tokens, numbers)", f"{record_expr} AS record"
        )
    )


def _number(key: str) -> str:
    return f"nanvl(IF(tokens IS NULL, typed.{key}, numbers[{NUMBER_KEYS.index(key)}]), NULL)"


def _text(key: str) -> str:
    token = f"tokens.`~{key}`"
    return f"""
        CASE
            WHEN tokens._corrupt IS NOT NULL OR {token} = '"NaN"' THEN NULL
            WHEN startswith({token}, '"') THEN trim(BOTH '"' FROM {token})
            ELSE typed.{key}
        END"""


def flatten_record(messages_df: DataFrame) -> DataFrame:
    """Flatten the ``record`` struct into top-level columns.

    A generator is used to block predicate pushdown. With ``record.*``, Spark would push downstream filters below the
    parse and reparse each message for every field they reference.
    """
    return messages_df.selectExpr("* EXCEPT (record)", "inline(array(record))")


def decode_readings(messages_df: DataFrame) -> DataFrame:
    """Replace ``payload`` with ``parse_status`` and the 28 reading columns. Missing, mistyped and NaN fields are null."""
    return flatten_record(parse_json(decode_payload(messages_df)))
