"""SQL expressions for cleaning pincodes, place names and numeric strings."""

import re
from collections.abc import Iterable

from pingrid.vocabulary import (
    DECIMAL_PATTERN,
    NON_FINITE_PATTERN,
    PINCODE_PATTERN,
    PLACEHOLDER_VALUES,
    WHITESPACE_PATTERN,
    WHITESPACE_CHARS,
)


def literal(text: str) -> str:
    """Quote and escape a Python string as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def case_insensitive_pattern(words: Iterable[str]) -> str:
    """Build a case-insensitive regex that matches any of the words."""
    return "(?i:" + "|".join(map(re.escape, words)) + ")"


def matches(text: str, pattern: str) -> str:
    """Check whether the entire text matches the pattern."""
    anchored_pattern = literal(rf"^(?:{pattern})\z")
    return f"({text} RLIKE {anchored_pattern})"


def first_match(text: str, pattern: str, group: int = 1) -> str:
    """Extract a capture group from the first match; null if there is no match."""
    return f"get(regexp_extract_all({text}, {literal(pattern)}, {group}), 0)"


def trim_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    return f"trim(BOTH {literal(WHITESPACE_CHARS)} FROM {text})"


def number(text: str) -> str:
    """Parse a decimal string as a double; NaN for non-finite literals, null if unparseable."""
    return f"""CASE WHEN {matches(text, DECIMAL_PATTERN)} THEN double({text})
                    WHEN {matches(trim_whitespace(text), DECIMAL_PATTERN)} THEN double({trim_whitespace(text)})
                    WHEN {matches(trim_whitespace(text), NON_FINITE_PATTERN)} THEN double('NaN') END"""


def clean_pincode(text: str) -> str:
    """Extract the six digits from ``291004`` or ``291004 - East``; null for any other format."""
    return first_match(trim_whitespace(text), rf"^{PINCODE_PATTERN}\z")


def _is_placeholder(text: str) -> str:
    """Check for a placeholder value. The length check skips the regex for most real names."""
    is_short = f"octet_length({text}) <= {max(map(len, PLACEHOLDER_VALUES))}"
    return f"({is_short} AND {matches(text, case_insensitive_pattern(PLACEHOLDER_VALUES))})"


def clean_name(text: str) -> str:
    """Trim the text; null if it is blank or a placeholder."""
    return (
        f"IF({_is_placeholder(trim_whitespace(text))}, NULL, {trim_whitespace(text)})"
    )


def clean_field(field: str, text: str) -> str:
    """Apply the cleaning rule for ``field``: pincode, district, state or address."""
    return clean_pincode(text) if field == "pincode" else clean_name(text)


def clean_area_name(text: str) -> str:
    """Strip the leading pincode from an area name; null if nothing remains."""
    return first_match(
        trim_whitespace(text),
        rf"(?s)^(?:[0-9]{{6}}{WHITESPACE_PATTERN}*+[-–]?+{WHITESPACE_PATTERN}*+)?+(.+)",
    )


def extract_embedded_pincode(text: str) -> str:
    """Extract the first standalone six-digit number, as in ``Zone 291004``."""
    return first_match(text, r"(?<![\p{L}\p{N}_])([0-9]{6})(?![\p{L}\p{N}_])")


def extract_leading_pincode(text: str) -> str:
    """Extract the pincode from an area name such as ``291004`` or ``291004 - East``."""
    return first_match(text, r"^\s*+([0-9]{6})(?:\s*+[-–]|\z)")


def extract_report_pincode(text: str) -> str:
    """Extract the leading six digits of a stored pincode, ignoring any suffix."""
    return first_match(text, r"^\s*+([0-9]{6})")


def is_valid_report_name(text: str) -> str:
    """Check that a stored name is not null or, after trimming spaces, a placeholder. Never null."""
    return f"({text} IS NOT NULL AND NOT {_is_placeholder(f'trim({text})')})"
