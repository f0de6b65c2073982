"""Strict CSV parsing and validation in DuckDB SQL."""

from celltrail.schemas import LONG, Feed

_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'


def build_classified_lines_query(raw_feed: Feed, typed_feed: Feed) -> str:
    """Build a subquery of non-header lines with their `fields` and rejection `reason`, if any."""
    bad_integer = " OR ".join(
        f"(fields[{position}] <> '' AND (NOT regexp_full_match(fields[{position}], '-?[0-9]+')"
        f" OR TRY_CAST(fields[{position}] AS BIGINT) IS NULL))"
        for position, column in enumerate(typed_feed.schema, start=1)
        if column.dataType == LONG
    )
    return f"""(
    SELECT *, CASE WHEN NOT regexp_full_match(line, '{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*') THEN 'quoting'
                   WHEN len(fields) <> {len(typed_feed.schema)} THEN 'field_count'
                   WHEN {bad_integer} THEN 'bad_integer' END AS reason
    FROM (SELECT *, [if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
                     FOR field IN regexp_extract_all(line || ',', '({_FIELD_PATTERN}),', 1)] AS fields
          FROM {raw_feed.name} WHERE line_no <> 1))"""


def build_valid_rows_query(raw_feed: Feed, typed_feed: Feed) -> str:
    """Build a query that parses valid lines into typed columns."""
    columns = ", ".join(
        f"TRY_CAST(nullif(fields[{position}], '') AS {column.dataType.simpleString()}) AS {column.name}"
        for position, column in enumerate(typed_feed.schema, start=1)
    )
    lines_query = build_classified_lines_query(raw_feed, typed_feed)
    return (
        f"SELECT file_name, line_no, {columns} FROM {lines_query} WHERE reason IS NULL"
    )
