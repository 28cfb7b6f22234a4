"""SQL expressions for strict RFC 4180 parsing of CSV records and fields.

Spark's CSV source silently repairs malformed quoting, applies one header to all files and cannot
split a file with multiline quoted fields. All three are unacceptable for incoming files, so they
are read as text and parsed with these expressions. All regex quantifiers are possessive, which
keeps matching linear and avoids stack overflows for fields of any length.
"""

from __future__ import annotations

import string

from loanloom.functions.sql_text import literal

# Field values treated as null, matching the pandas default NA values.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+"?+|\r(?!\n))++'
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_WELL_FORMED_PATTERN = rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def records(file_text: str) -> str:
    """Split a file into records, dropping line endings and empty lines."""
    return f"regexp_extract_all({_strip_bom(file_text)}, r'{_RECORD_PATTERN}', 0)"


def extract_header(file_text: str) -> str:
    """Extract the header record; null if the file has none."""
    return f"regexp_substr({_strip_bom(file_text)}, r'{_RECORD_PATTERN}')"


def is_well_formed(record: str) -> str:
    """Check whether every field is either fully quoted or free of quotes and line breaks."""
    return f"({record} RLIKE r'{_WELL_FORMED_PATTERN}')"


def split_fields(record: str) -> str:
    """Split a record into fields and unquote them; null if the quoting is malformed."""
    return f"""CASE
        WHEN {_is_plain_record(record)} THEN split({record}, ',')
        WHEN {is_well_formed(record)} THEN transform(
            regexp_extract_all({record} || ',', r'({_FIELD_PATTERN}),', 1),
            cell -> if(startswith(cell, '"'),
                       replace(substring(cell, 2, length(cell) - 2), '""', '"'),
                       cell))
    END"""


def count_fields(record: str) -> str:
    """Count a record's fields; null if malformed. Plain records only need a comma count."""
    comma_count = f"octet_length({record}) - octet_length(replace({record}, ','))"
    regex_field_count = f"if({is_well_formed(record)}, regexp_count({record} || ',', r'{_FIELD_PATTERN},'), NULL)"
    return f"if({_is_plain_record(record)}, {comma_count} + 1, {regex_field_count})"


def null_if_missing(field: str) -> str:
    """Replace the field with null if it exactly matches one of ``NULL_MARKERS``."""
    return f"if({field} IN ({', '.join(map(literal, NULL_MARKERS))}), NULL, {field})"


def ascii_lower(text: str) -> str:
    """Lowercase A-Z only, so that non-ASCII letters never map to ASCII ones."""
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _is_plain_record(record: str) -> str:
    return rf"""(NOT contains({record}, '"') AND NOT contains({record}, '\r'))"""


def _strip_bom(text: str) -> str:
    return rf"if(startswith({text}, '\uFEFF'), substring({text}, 2), {text})"
