"""Parse numbers, dates and file names from raw strings. Malformed input returns null instead of raising an error."""

from __future__ import annotations

from duskline.functions.sql import is_finite, literal

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

NUMBER = r"^ *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"

_OPTIONAL_TIME = r"(?: \d\d?:\d\d(?::\d\d)?)? *\z"
YEAR_FIRST_DATE = r"^ *(?!0000)\d{4}-\d\d-\d\d" + _OPTIONAL_TIME
MONTH_FIRST_DATE = r"^ *\d\d?/\d\d?/(?!0000)\d{4}" + _OPTIONAL_TIME
SHORT_YEAR_DATE = r"^ *\d\d?/\d\d?/\d\d" + _OPTIONAL_TIME
_MONTH_DAY_YEAR = r"^ *(\d+)/(\d+)/(\d+)"


def strip(text: str) -> str:
    """Trim leading and trailing Unicode whitespace. Spark's ``trim`` removes only ASCII spaces."""
    # Fast path: trimming a character set is slow, and most values start and end with a printable ASCII character.
    is_trimmed = f"ascii({text}) BETWEEN 33 AND 126 AND ascii(substr({text}, -1)) BETWEEN 33 AND 126"
    return f"if({is_trimmed}, {text}, btrim({text}, {literal(WHITE_SPACE)}))"


def to_number(text: str) -> str:
    """Parse a decimal string as a double. Return null on overflow or for input like ``NaN``, ``inf`` or ``20-29``."""
    could_overflow = (
        f"contains({text}, 'e') OR contains({text}, 'E') OR octet_length({text}) > 308"
    )
    value = f"try_cast({text} AS double)"
    return f"if({text} RLIKE {literal(NUMBER)} AND (NOT ({could_overflow}) OR {is_finite(value)}), {value}, NULL)"


def to_local_time(text: str) -> str:
    """Parse ``yyyy-MM-dd``, ``M/d/yyyy`` or ``M/d/yy`` (20yy), with an optional ``H:mm[:ss]``, as ``timestamp_ntz``."""
    pattern = literal(_MONTH_DAY_YEAR)
    return f"""try_cast(
        CASE WHEN {text} RLIKE {literal(YEAR_FIRST_DATE)} THEN {text}
             WHEN {text} RLIKE {literal(MONTH_FIRST_DATE)} THEN regexp_replace({text}, {pattern}, '$3-$1-$2')
             WHEN {text} RLIKE {literal(SHORT_YEAR_DATE)} THEN regexp_replace({text}, {pattern}, '20$3-$1-$2')
        END AS timestamp_ntz)"""


def base_name(path: str) -> str:
    """Return the path component after the last ``/``."""
    return f"substring_index({path}, '/', -1)"
