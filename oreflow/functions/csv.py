"""SQL expressions for parsing CSV text.

Spark's CSV reader applies a single header to all input files and doesn't preserve record order. Each upload has its
own header and must retain its record order, so uploads are loaded as text and parsed with these expressions.
"""

import codecs
import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr, udf

from oreflow.functions.sql import literal, sql_literals, matches

# Field values treated as null, whether or not they are quoted. Matching is case-sensitive and precedes trimming.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_LINE_END = r"\r?\n"


def is_null_token(field: str) -> str:
    return f"({field} IN ({sql_literals(NULL_TOKENS)}))"


def strip_bom(text: str) -> str:
    return rf"IF(startswith({text}, '\uFEFF'), substring({text}, 2), {text})"


@dataclass(frozen=True)
class CsvFormat:
    """CSV dialect with LF or CRLF line endings. Quoted fields may contain separators, newlines and doubled quotes.

    A double quote only opens a quoted field at the start of a field. Backslash and # have no special meaning.
    """

    separator: str = ","
    encoding: str = "UTF-8"

    def __post_init__(self) -> None:
        codecs.lookup(self.encoding)
        if len(self.separator) != 1 or self.separator in '"\r\n':
            raise ValueError(
                f"The separator must be one character, and no quote or line end: {self.separator!r}"
            )

    @property
    def has_byte_lines(self) -> bool:
        """Whether files in this encoding can be split after any LF byte. False for UTF-16 and UTF-32."""
        return b"\n".decode(self.encoding, "replace") == "\n"

    def decode(self, content: str) -> Column:
        """Decode a binary column to a string, returning null if the bytes are invalid in this encoding."""
        encoding = codecs.lookup(self.encoding).name
        if encoding in ("utf-8", "utf-8-sig"):
            return expr(f"try_validate_utf8(string({content}))")
        if encoding == "iso8859-1":
            return expr(f"decode({content}, 'ISO-8859-1')")

        # Fall back to a UDF: Spark supports few other encodings, and a single invalid byte would fail the job.
        @udf("string", useArrow=True)
        def decode_or_null(data: bytes | None) -> str | None:
            try:
                return None if data is None else data.decode(encoding)
            except UnicodeError:
                return None

        return decode_or_null(content)

    def records(self, text: str) -> str:
        """Split text into records, dropping line endings and blank lines. An unclosed quote consumes the remainder."""
        pattern = rf"({self._record})(?:{_LINE_END}|\z)"
        lines = f"regexp_extract_all({text}, {literal(pattern)}, 1)"
        return f"filter({lines}, line -> trim(LEADING {literal(self._blanks)} FROM line) != '')"

    def fields(self, record: str) -> str:
        """Split a record into an array of unquoted fields."""
        quoted_pattern = literal(rf'(?s)"({_QUOTED_CONTENT})"(.*)')
        content = f"regexp_extract(raw, {quoted_pattern}, 1)"
        suffix = f"regexp_extract(raw, {quoted_pattern}, 2)"
        unquoted = f"""IF(startswith(raw, '"'), concat(replace({content}, '""', '"'), {suffix}), raw)"""
        field_pattern = literal(f"({self._field(closed=True)}){self._escaped}")
        raw_fields = f"regexp_extract_all(concat({record}, {literal(self.separator)}), {field_pattern}, 1)"
        plain_fields = f"split({record}, {literal(self._escaped)})"
        return f"""IF(contains({record}, '"'), transform({raw_fields}, raw -> {unquoted}), {plain_fields})"""

    def ends_inside_quotes(self, text: str) -> str:
        """Check whether the text ends in an unclosed quoted field. The text must start at a record boundary."""
        field = self._field(closed=True)
        return f"(NOT {matches(text, f'{field}(?:(?:{self._escaped}|{_LINE_END}){field})*+')})"

    def is_blank(self, text: str) -> str:
        """Check whether the text contains no records."""
        return matches(text, f"(?:[{self._blanks}]|{_LINE_END})*+")

    def first_record_length(self, text: str) -> str:
        """Return the length of the first record in characters, including its line ending."""
        pattern = rf"\A{self._record}(?:{_LINE_END}|\z)"
        return f"length(regexp_extract({text}, {literal(pattern)}, 0))"

    def cut(self, text: str, record_count: str) -> str:
        """Split text into an array of consecutive chunks of up to ``record_count`` records."""
        record = (
            rf"(?:(?:[{self._blanks}]*+{_LINE_END})*+{self._record}(?:{_LINE_END}|\z))"
        )
        return f"regexp_extract_all({text}, concat({literal(record)}, '{{1,', string({record_count}), '}}+'), 0)"

    @property
    def _escaped(self) -> str:
        return re.escape(self.separator)

    @property
    def _blanks(self) -> str:
        return " \t".replace(self.separator, "")

    @property
    def _record(self) -> str:
        field = self._field(closed=False)
        return f"{field}(?:{self._escaped}{field})*+"

    def _field(self, closed: bool) -> str:
        terminator = '"' if closed else r'(?:"|\z)'
        return rf'(?:"{_QUOTED_CONTENT}{terminator}|(?!"))(?:[^{self._escaped}\r\n]++|\r(?!\n))*+'
