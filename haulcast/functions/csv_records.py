"""Strict RFC 4180 parsing of single lines. ``from_csv`` silently repairs malformed quoting, so it cannot report it."""

from haulcast.functions.expressions import text

# Possessive quantifiers keep matching time linear in the line length.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
# Like Spark's CSV reader, this pattern allows a quote inside an unquoted field (e.g. an inch mark).
_UNCLOSED_FIELD_PATTERN = (
    rf'(?:(?:"{_QUOTED_CONTENT_PATTERN}"|(?!")[^,]*+),)*+"{_QUOTED_CONTENT_PATTERN}\z'
)


def parse_csv_fields(line: str) -> str:
    """Split a line into an array of unquoted fields. Return null if the line is null or has malformed quoting."""
    raw_fields = (
        f"regexp_extract_all(concat({line}, ','), {text(f'({_FIELD_PATTERN}),')}, 1)"
    )
    unquoted = (
        """if(startswith(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
    )
    return (
        f"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',', -1) """
        f"WHEN {line} RLIKE {text(_RECORD_PATTERN)} THEN transform({raw_fields}, f -> {unquoted}) END"
    )


def opens_quoted_field(line: str) -> str:
    """Check whether the line, parsed as the start of a record, ends inside a quoted field.

    Excludes lines that could also be parsed as closing one multiline field and opening another.
    """
    opening = rf"\A{_UNCLOSED_FIELD_PATTERN}"
    reopening = rf'\A{_QUOTED_CONTENT_PATTERN}",{_UNCLOSED_FIELD_PATTERN}'
    has_odd_quote_count = (
        f"""(length({line}) - length(replace({line}, '"', ''))) % 2 = 1"""
    )
    return f"({line} RLIKE {text(opening)} AND ({has_odd_quote_count} OR NOT {line} RLIKE {text(reopening)}))"


def closes_quoted_field(line: str) -> str:
    """Check whether the line could end a record whose quoted field started on an earlier line."""
    closing = rf'\A{_QUOTED_CONTENT_PATTERN}"(?:,{_FIELD_PATTERN})*+\z'
    return f"({line} RLIKE {text(closing)})"
