"""Java regular expressions and checksum validation for PII that can be detected by its format."""

from dataclasses import dataclass
from string import digits

from pyspark.sql import Column
from pyspark.sql import functions as F

# Street name suffixes.
STREET_WORDS = "Street Road Avenue Lane Drive Close Way Place Square Terrace Court Boulevard St Rd Ave".split()

# Digits plus Latin, Greek and Cyrillic letters.
ALPHANUMERIC_CHARS = r"0-9A-Za-zÀ-ɏͰ-ӿ"

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"\p{XDigit}{1,4}"
_COUNTRY_CODE = r"\+(?:[17]|\d{3}(?=[ .(-])|\d\d)[ .-]?"
_SECRET_NAME = (
    r"""(?i:token|secret|password|passwd|(?:api|access|secret)[_-]?key)["']? ?[:=] ?"""
)


@dataclass(frozen=True)
class EntityFormat:
    """One format of an entity type: a prefix (``lead``) that is preserved and a ``body`` that is replaced.

    An ambiguous format only matches in the context given by ``setting``, an assertion on the preceding text.
    """

    kind: str
    lead: str
    body: str
    setting: str = ""


# Order matters: the first matching format takes precedence.
ENTITY_FORMATS = (
    EntityFormat(
        "email",
        "",
        rf"[{ALPHANUMERIC_CHARS}][{ALPHANUMERIC_CHARS}._%+-]{{0,63}}+@[{ALPHANUMERIC_CHARS}][{ALPHANUMERIC_CHARS}.-]*\.[{ALPHANUMERIC_CHARS}&&\p{{L}}]{{2,}}",
    ),
    EntityFormat("secret", rf"""{_SECRET_NAME}["']""", r"""[^\s"']{8,}+"""),
    EntityFormat("secret", _SECRET_NAME, r"(?=[A-Za-z_+/-]*+\d)[\w+/-]{8,}+"),
    # Match a key to the end of its word. If the match could fail there, every prefix inside it would be retried.
    EntityFormat(
        "secret",
        r"(?:AKIA|gh[opsru]_|sk-|xox[abp]-)",
        rf"[\w-]{{16}}[{ALPHANUMERIC_CHARS}_-]*+",
    ),
    EntityFormat(
        "iban", "", r"[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?\d[A-Z\d]{3}){2,6}(?: ?\d{1,3})?"
    ),
    EntityFormat(
        "card", r"(?<!\d\.)", r"\d{14,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}"
    ),
    EntityFormat("ipv4", r"(?<!\d\.)", rf"{_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    EntityFormat(
        "ipv6",
        "",
        rf"(?:{_HEXTET}:){{7}}{_HEXTET}|(?:{_HEXTET}:){{2,6}}(?::{_HEXTET}){{1,5}}",
    ),
    EntityFormat("ssn", "", r"\d{3}-\d\d-\d{4}"),
    EntityFormat(
        "phone", rf"(?:{_COUNTRY_CODE})?", r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    ),
    EntityFormat("phone", _COUNTRY_CODE, r"\(?\d(?:[ .()-]{0,2}\d){6,11}"),
    EntityFormat(
        "phone",
        "0",
        r"\d{2,3}[ -]\d{3,4}[ -]\d{4}|\d{4} \d{3} ?\d{3}|[1-9](?:[ .]\d\d){4}",
    ),
    EntityFormat(
        "phone",
        "1[3-9]",
        r"\d[ -]?\d{4}[ -]?\d{4}",
        setting=r"(?=1)(?<=[一-鿿]\W{0,2})",
    ),
    EntityFormat(
        "address",
        "",
        rf"[1-9]\d{{0,3}}[a-z]? (?:\p{{Lu}}\p{{Ll}}++ ){{1,3}}(?:{'|'.join(STREET_WORDS)})",
    ),
    EntityFormat(
        "postcode", "", r"[A-Z]{1,2}\d[A-Z\d]? \d(?![GMT]B)[ABD-HJLNP-UW-Z]{2}"
    ),
)

_ANY_FORMAT_PATTERN = "|".join(
    f"{fmt.setting}{fmt.lead}(?:{fmt.body})" for fmt in ENTITY_FORMATS
)


def build_entity_pattern(*extra_patterns: str) -> str:
    """Build a regex that matches any entity format or any of ``extra_patterns``, but never inside a word."""
    return f"(?<![{ALPHANUMERIC_CHARS}])(?:{'|'.join([_ANY_FORMAT_PATTERN, *extra_patterns])})(?![{ALPHANUMERIC_CHARS}])"


def contains_entity_format(text: Column) -> Column:
    """Check whether ``text`` contains any entity format, prefiltering on the characters that a match requires."""
    return (text.rlike("[0-9@:=_-]") | text.contains("AKIA")) & text.rlike(
        build_entity_pattern()
    )


def classify_mention(mention: Column) -> Column:
    """Return a mention's entity type (``kind``) and preserved prefix (``lead``). The type defaults to ``name``."""

    def build_result(entity_type: str, prefix: Column) -> Column:
        return F.struct(F.lit(entity_type).alias("kind"), prefix.alias("lead"))

    def match_format(fmt: EntityFormat) -> Column:
        anchored_pattern = rf"\A({fmt.lead})(?:{fmt.body})\z"
        return F.when(
            mention.rlike(anchored_pattern),
            build_result(fmt.kind, F.regexp_extract(mention, anchored_pattern, 1)),
        )

    name_result = build_result("name", F.lit(""))
    return F.when(mention.rlike(r"\A\p{L}{1,19}\z"), name_result).otherwise(
        F.coalesce(*map(match_format, ENTITY_FORMATS), name_result)
    )


def is_valid_entity(entity_type: Column, value: Column) -> Column:
    """Validate a card's issuer prefix and Luhn digit, or an IBAN's check digits. Other types always pass."""
    is_valid_card = value.rlike(r"\A(?:2[2-7]|[3-6])") & (
        value == with_luhn_digit(F.left(value, F.length(value) - 1))
    )
    is_valid_iban = value == iban(F.left(value, F.lit(2)), F.substr(value, F.lit(5)))
    return (
        F.when(entity_type == "card", is_valid_card)
        .when(entity_type == "iban", is_valid_iban)
        .otherwise(True)
    )


def with_luhn_digit(number: Column) -> Column:
    """Append the Luhn check digit to a card number."""

    def weight_digit(digit: Column, position: Column) -> Column:
        return (
            F.when(position % 2 == 0, F.translate(digit, digits, "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    total = F.aggregate(
        F.transform(F.split(F.reverse(number), ""), weight_digit),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.concat(number, F.pmod(-total, F.lit(10)).cast("string"))


def iban(country: Column, account: Column) -> Column:
    """Build an IBAN with mod-97 check digits. The checksum maps letters to the numbers 10 to 35."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        return F.concat(remainder.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    remainder = F.aggregate(
        F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), update_remainder
    )
    return F.concat(country, F.lpad((98 - remainder).cast("string"), 2, "0"), account)
