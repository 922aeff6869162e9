"""Cleaning and normalization of free text, labels, email addresses and phone numbers."""

from oreflow.functions.sql import literal, sql_literals, matches

# All characters with the Unicode White_Space property. By default, SQL's trim removes only spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Placeholders for missing values, matched case-sensitively after trimming.
MISSING_TEXTS = ("", "nan", "None")

# Basic email validation: exactly one @, no whitespace, and a dot inside the domain.
EMAIL = r"(?U)[^@\s]+@[^@\s]+\.[^@\s]+"


def strip(text: str) -> str:
    """Trim Unicode whitespace. Skip the slow character-set trim when both ends are visible ASCII characters."""
    last_byte = f"substr(binary({text}), -1)"
    has_visible_ends = f"{text} >= '!' AND {text} < '~' AND {last_byte} >= binary('!') AND {last_byte} <= binary('~')"
    return f"IF({has_visible_ends}, {text}, btrim({text}, {literal(WHITE_SPACE)}))"


def null_if_missing(text: str) -> str:
    return f"CASE WHEN {text} NOT IN ({sql_literals(MISSING_TEXTS)}) THEN {text} END"


def clean_text(text: str) -> str:
    """Trim whitespace and replace missing-value placeholders with null."""
    return null_if_missing(strip(text))


def title_case(text: str) -> str:
    """Capitalize each sequence of letters, e.g. "k'tavi-9b" becomes "K'Tavi-9B".

    ``initcap`` only treats spaces as word boundaries. If a letter follows any other non-letter, a space is temporarily
    inserted before each sequence of letters.
    """
    spaced = rf"regexp_replace({text}, r'\p{{L}}+', ' $0')"
    capitalized = rf"regexp_replace(initcap({spaced}), r' (?=\p{{L}})', '')"
    return rf"IF({text} RLIKE r'[^\p{{L}} ]\p{{L}}', {capitalized}, initcap({text}))"


def email_or_null(text: str) -> str:
    return f"CASE WHEN {matches(text, EMAIL)} THEN {text} END"


def phone_digits(text: str) -> str:
    """Remove all characters except Unicode decimal digits and plus signs."""
    return rf"regexp_replace({text}, r'[^\p{{Nd}}+]+', '')"


def json_string(text: str) -> str:
    """Encode text as a JSON string, calling ``to_json`` only when escaping is needed."""
    return rf"""IF({text} RLIKE r'["\\\x00-\x1f]', btrim(to_json(array({text})), '[]'), concat('"', {text}, '"'))"""
