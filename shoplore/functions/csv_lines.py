"""Line-level CSV parsing for files with varying schemas, with detection of malformed lines.

`from_csv` supports neither: it requires one schema for all lines and silently accepts unterminated quotes.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)

# A quoted field (inner quotes doubled) or an unquoted one. Possessive quantifiers avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if a quoted field doesn't end with its closing quote."""
    is_well_formed = line.rlike(rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"))
    return when(~line.contains('"'), split(line, ",")).when(is_well_formed, fields)


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a `split_fields` field, if it has any, and unescape its inner quotes."""
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
