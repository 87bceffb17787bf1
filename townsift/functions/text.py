"""Cleaning and matching of free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

OTHER = "OTHER"

# The characters Python's str.strip removes: Unicode whitespace and the separators U+001C to U+001F.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Replacements that convert a wildcard term to a regex: quote each literal
# character, map ``_`` to any character, and start a new atomic group at each ``%``.
WILDCARD_REWRITES = (
    (r"(?s)\\(.)|([^%_])", r"\\Q$1$2\\E"),
    (r"(?<!\\Q)_", "."),
    (r"(?<!\\Q)%", ")(?>.*?"),
)
WILDCARD_REGEX_TEMPLATE = r"(?s)\A(?>.*?%s)"

LINE_START = r"\n([^,\n]*+),"
# A term without these characters is a literal, and matches if and only if it is in line_starts(text).
# Any other term is treated as a pattern.
SPECIAL_CHAR_PATTERN = r"[%_\\,\n]"


def upper_text(text: Column) -> Column:
    """Convert to uppercase using Unicode rules, preserving whitespace."""
    return F.upper(text)


def clean_name(name: Column, marker: str = "*") -> Column:
    """Remove all footnote markers, convert to uppercase, then trim spaces (U+0020 only)."""
    return F.trim(upper_text(F.replace(name, F.lit(marker), F.lit(""))))


def strip_text(text: Column) -> Column:
    """Trim all leading and trailing whitespace, including Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def strip_padding(text: Column) -> Column:
    """Trim leading and trailing spaces and tabs."""
    return F.btrim(text, F.lit(" \t"))


def fill_null_label(label: Column, default: str = OTHER) -> Column:
    """Replace null with a default label."""
    return F.coalesce(label, F.lit(default))


def digits_to_int(text: Column) -> Column:
    """Parse all ASCII digits as one bigint (``1,000+`` becomes 1000). Return null on overflow or if there are none."""
    return F.regexp_replace(text, "[^0-9]+", "").try_cast("bigint")


def urn_id(urn: Column) -> Column:
    """Return the fourth colon-separated segment of a URN, or null if it is missing."""
    return F.get(F.split(urn, ":"), 3)


def words(text: Column) -> Column:
    """Extract lowercase words in order. ``+`` and ``#`` count as letters, as in C++ and C#."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}0-9+#]+"), 0)


def tokenize_words(text: Column) -> Column:
    """Split text into lowercase tokens of either letters or ASCII digits, preserving order."""
    return F.transform(
        F.regexp_extract_all(text, F.lit(r"\p{L}+|[0-9]+"), 0),
        lambda token: F.lower(token),
    )


def line_starts(text: Column) -> Column:
    """Extract the text before each line's first comma, skipping the first line and lines without a comma."""
    return F.regexp_extract_all(text, F.lit(LINE_START), 1)


def format_address_line(term: Column) -> Column:
    """Format a term as an address line, with a leading newline and a trailing comma."""
    return F.concat(F.lit("\n"), term, F.lit(","))


def matches_address_line(text: Column, term: Column) -> Column:
    """Check whether the text contains the term directly between a newline and a comma.

    Matching is case-sensitive. In the term, ``%`` matches zero or more characters, ``_`` matches exactly one,
    and a backslash escapes the next character. Each segment between ``%`` wildcards matches atomically at its
    first occurrence. This avoids the catastrophic backtracking that LIKE can cause on long strings.
    """
    pattern = format_address_line(term)
    for regex, replacement in WILDCARD_REWRITES:
        pattern = F.regexp_replace(pattern, regex, replacement)
    return F.rlike(text, F.format_string(WILDCARD_REGEX_TEMPLATE, pattern))


def greatest_match(candidates: Column) -> Column:
    """Return the greatest match in code point order, or null if the array is empty."""
    return F.array_max(candidates)
