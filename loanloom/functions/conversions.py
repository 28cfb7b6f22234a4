"""SQL expressions for strictly parsing raw strings as numbers.

Spark's built-in casts are too lenient for financial data: they ignore leading and trailing tabs and
line breaks, and accept ``1e5`` and non-ASCII digits as amounts. The patterns below define the valid
formats. Regex matching is slower than casting, so strings that cannot be affected by that leniency
skip the regex and are cast directly.
"""

from __future__ import annotations

from collections.abc import Mapping

from loanloom.schemas import MONEY

INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
AMOUNT_PATTERN = r"^ *[+-]?(?:[0-9]++[.]?[0-9]*|[.][0-9]+) *\z"
WHOLE_FLOAT_PATTERN = r"^ *[+-]?[0-9]+[.]0+ *\z"


def to_integer(text: str, sql_type: str = "int", whole_floats: bool = False) -> str:
    """Parse optionally signed ASCII digits as ``sql_type``; null if invalid or out of range.

    With ``whole_floats``, also accept values like ``-412.0``, as written by tools that store
    nullable integer columns as floats.
    """
    return f"""CASE
        WHEN contains({text}, '.') THEN {parse_whole_float(text, sql_type) if whole_floats else "NULL"}
        WHEN {_is_trimmed(text)} OR {text} RLIKE r'{INTEGER_PATTERN}'
        THEN try_cast({text} AS {sql_type})
    END"""


def parse_whole_float(text: str, sql_type: str = "int") -> str:
    """Parse a string like ``-412.0`` as an integer; null for any other format."""
    integer_part = f"try_cast(substring_index({text}, '.', 1) AS {sql_type})"
    return f"CASE WHEN {text} RLIKE r'{WHOLE_FLOAT_PATTERN}' THEN {integer_part} END"


def to_amount(text: str) -> str:
    """Parse a plain decimal, rounding to cents (half away from zero); null if invalid."""
    is_ascii = f"octet_length({text}) = length({text})"
    has_exponent = f"(contains({text}, 'e') OR contains({text}, 'E'))"
    return f"""CASE
        WHEN ({_is_trimmed(text)} AND {is_ascii} AND NOT {has_exponent})
            OR {text} RLIKE r'{AMOUNT_PATTERN}'
        THEN try_cast({text} AS {MONEY})
    END"""


def to_number(text: str, sql_type: str) -> str:
    """Strictly parse a string as an amount or an integer, depending on ``sql_type``."""
    return to_amount(text) if sql_type == MONEY else to_integer(text, sql_type)


def days_past_due(due_day: str, pay_day: str) -> str:
    """Compute days past due: 0 if paid on time, null if a day is null or on int overflow."""
    delay = f"(bigint({pay_day}) - {due_day})"
    return f"if({delay} < 0, 0, try_cast({delay} AS int))"


def finite(number: str) -> str:
    """Cast to double, mapping NaN and infinities to null. Relies on NaN sorting above infinity."""
    return f"if(abs(double({number})) < double('inf'), double({number}), NULL)"


def exceeds_max_length(max_lengths: Mapping[str, int]) -> str:
    """Check whether any column exceeds its maximum length in code points; never null."""
    any_too_long = " OR ".join(
        f"length({name}) > {limit}" for name, limit in max_lengths.items()
    )
    return f"coalesce({any_too_long}, false)"


def _is_trimmed(text: str) -> str:
    """Check whether the string starts with a character from '+' to '9' and ends with a digit."""
    last_char = f"substr({text}, -1)"
    return f"({text} >= '+' AND {text} < ':' AND {last_char} >= '0' AND {last_char} <= '9')"
