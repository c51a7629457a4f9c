"""Column expressions for parsing and formatting CSV.

Records are delimited by LF or CRLF and fields by commas. A double quote at the start of a field
opens a quoted section that may contain commas, line breaks and doubled quotes; anywhere else it
is a literal character. An empty line is a record with one empty field.

The patterns use possessive quantifiers, so they never backtrack or overflow the stack on long
fields. Text without quotes takes a fast path that uses cheaper string functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_SECTION_TAIL = r'(?:[^"]++|"")*+"'
_QUOTED_SECTION = rf'(?<![^,\n])"{_QUOTED_SECTION_TAIL}'
_QUOTE = rf'{_QUOTED_SECTION}|(?<=[^,\n])"'
_OUTSIDE_QUOTES = rf'(?:[^"]++|{_QUOTE})*+'

_RECORD = rf'\G(?!\z)((?:[^"\r\n]++|{_QUOTE}|\r(?!\n))*+)(?:\r?\n|\z)'
_FIELD = rf"\G((?:{_QUOTED_SECTION})?+[^,]*+),"
_QUOTED_FIELD = r'(?s)\A"((?:[^"]++|"")*+)"(.*)'
_NEEDS_QUOTES = r'[",\r\n]'


def ends_inside_quotes(text: str, starts_inside: bool = False) -> str:
    """Return SQL that checks whether the text ends in a quoted section. It may also start in one."""
    prefix_pattern = _QUOTED_SECTION_TAIL if starts_inside else ""
    is_closed = rf"{text} RLIKE r'\A{prefix_pattern}{_OUTSIDE_QUOTES}\z'"
    return f"IF({_contains_quote(text)}, NOT {is_closed}, {starts_inside})"


def split_records(text: str) -> Column:
    """Split CSV text into raw records, without line terminators."""
    return F.expr(rf"""
        IF(
            {_contains_quote(text)} OR contains(binary({text}), X'0D') OR NOT endswith({text}, '\n'),
            regexp_extract_all({text}, r'{_RECORD}', 1),
            transform(array(split({text}, '\n')), lines -> slice(lines, 1, size(lines) - 1))[0]
        )
        """)


def split_fields(record: str) -> Column:
    """Split a record into unquoted field values."""
    values = f"transform({_split_raw_fields(record)}, field -> {_value('field')})"
    return F.expr(f"IF({_contains_quote(record)}, {values}, split({record}, ','))")


def replace_field(record: str, index: int, replace: Callable[[str], str]) -> str:
    """Return SQL that rewrites the field at zero-based `index` with the SQL built by `replace`.

    The replacement must not require quoting. If it is null, the record is left unchanged.
    """
    from_fields = f"""
        concat(
            concat_ws(',', slice(fields, 1, {index:d}), ''),
            {_let("value", _value(f"get(fields, {index:d})"), replace("value"))},
            concat_ws(',', '', slice(fields, {index + 2:d}, size(fields)))
        )
    """
    from_head = f"""
        concat(
            string(substr(binary(head), 1, octet_length(head) - octet_length(value))),
            {replace("value")},
            string(substr(binary({record}), octet_length(head) + 1))
        )
    """
    use_fast_path = (
        f"octet_length(head) < octet_length({record}) AND NOT {_contains_quote('head')}"
    )
    fast_path = _let("value", "substring_index(head, ',', -1)", from_head)
    replaced = f"IF({use_fast_path}, {fast_path}, {_let('fields', _split_raw_fields(record), from_fields)})"
    head = f"substring_index({record}, ',', {index + 1:d})"
    return f"coalesce({_let('head', head, replaced)}, {record})"


def format_line(record: str, row_no: str) -> str:
    """Return SQL that formats a record as an output line, without the line terminator.

    Readers treat CR before LF as part of the terminator, and U+FEFF at the start of a file as a
    byte order mark. When these characters are record data, they are escaped by doubling.
    """
    escaped = rf"IF(endswith({record}, '\r'), {record} || '\r', {record})"
    return rf"IF({row_no} = 1 AND startswith({record}, '\uFEFF'), '\uFEFF' || {escaped}, {escaped})"


def join_fields(values: str) -> Column:
    """Join an array of values into a CSV record, quoting only where necessary."""
    escaped = f"""IF(text RLIKE r'{_NEEDS_QUOTES}', '"' || replace(text, '"', '""') || '"', text)"""
    return F.expr(f"""
        IF(
            array_join({values}, '') RLIKE r'{_NEEDS_QUOTES}',
            array_join(transform({values}, text -> {escaped}), ','),
            array_join({values}, ',')
        )
        """)


def _contains_quote(text: str) -> str:
    """Return SQL that checks for a double quote. Spark searches binary faster than strings."""
    return f"contains(binary({text}), X'22')"


def _let(name: str, value: str, body: str) -> str:
    """Return SQL binding `value`, evaluated once, to `name` in `body`. Avoids `transform`'s copy."""
    return f"aggregate(array(), {value}, (same, unused) -> same, {name} -> {body})"


def _split_raw_fields(record: str) -> str:
    return f"regexp_extract_all({record} || ',', r'{_FIELD}', 1)"


def _value(field: str) -> str:
    quoted, suffix = (
        f"regexp_extract({field}, r'{_QUOTED_FIELD}', {group})" for group in (1, 2)
    )
    return f"""IF(startswith({field}, '"'), replace({quoted}, '""', '"') || {suffix}, {field})"""
