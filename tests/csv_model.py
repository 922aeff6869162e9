"""A slow, pure-Python reference implementation of CSV parsing and cleaning, used to verify the Spark plans."""

import random
import re
from dataclasses import dataclass
from decimal import Decimal

NULL_TOKENS = {""} | set(
    "#N/A|#N/A N/A|#NA|-1.#IND|-1.#QNAN|-NaN|-nan|1.#IND|1.#QNAN|<NA>|N/A|NA|NULL|NaN|None|n/a|nan|null".split(
        "|"
    )
)
NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)
TYPE_PATTERNS = {
    "integer": re.compile(r"[+-]?\d+", re.ASCII),
    "number": NUMBER,
    "boolean": re.compile("true|false", re.ASCII | re.IGNORECASE),
}

Record = list[str | None]


def split_records(text: str, separator: str) -> list[list[str]] | None:
    """Parse CSV text character by character into lists of fields. Returns ``None`` on an unterminated quote."""
    records = []
    fields = [""]
    state = "start"
    line_start = 0
    position = 0
    while position <= len(text):
        char = (
            "\r\n"
            if state != "quoted" and text.startswith("\r\n", position)
            else text[position : position + 1]
        )
        if state == "quoted":
            if not char:
                return None
            state, fields[-1] = (
                ("closed", fields[-1]) if char == '"' else ("quoted", fields[-1] + char)
            )
        elif char == '"' and state in ("start", "closed"):
            state, fields[-1] = "quoted", fields[-1] + (
                '"' if state == "closed" else ""
            )
        elif char == separator:
            state, fields = "start", [*fields, ""]
        elif char in ("\n", "\r\n", ""):
            if len(fields) > 1 or text[line_start:position].strip(" \t"):
                records.append(fields)
            state = "start"
            fields = [""]
            line_start = position + len(char)
        else:
            state, fields[-1] = "plain", fields[-1] + char
        position += len(char) or 1
    return records


def clean_cell(cell: str | None) -> str | None:
    return None if cell is None or cell.strip() in ("", "nan", "None") else cell.strip()


def column_names(header: list[str]) -> list[str]:
    names = []
    for index, field in enumerate(header):
        base_name = "_".join(re.findall("[a-z0-9]+", field.lower())) or str(index)
        name = base_name = f"col_{base_name}" if base_name[0].isdigit() else base_name
        suffix = 1
        while name in names:
            suffix += 1
            name = f"{base_name}_{suffix}"
        names.append(name)
    return names


@dataclass
class Upload:
    header: list[str]
    records: list[Record]

    def __post_init__(self) -> None:
        cleaned_records = [
            [clean_cell(cell) for cell in record] for record in self.records
        ]
        self.names = column_names(self.header)
        self.columns = [
            [cell for cell in column if cell is not None]
            for column in zip(*cleaned_records, strict=True)
        ]
        self.types = [self._type(cells) for cells in self.columns]
        non_empty_records = [record for record in cleaned_records if any(record)]
        unique_records = {}
        for record in non_empty_records:
            dedup_key = (
                self._value(cell, dtype, "text")
                for cell, dtype in zip(record, self.types, strict=True)
            )
            unique_records.setdefault(tuple(dedup_key), record)
        self.rows = list(unique_records.values())
        self.dropped = len(cleaned_records) - len(non_empty_records)
        self.duplicates = len(non_empty_records) - len(self.rows)
        self.null_cells = sum(row.count(None) for row in self.rows)

    def typed(self, row: Record) -> dict[str, object]:
        values = (
            self._value(cell, dtype, "boolean")
            for cell, dtype in zip(row, self.types, strict=True)
        )
        return dict(zip(self.names, values, strict=True))

    @staticmethod
    def _type(cells: list[str]) -> str:
        matching_types = (
            name
            for name, pattern in TYPE_PATTERNS.items()
            if all(map(pattern.fullmatch, cells))
        )
        return next(matching_types, "text") if cells else "empty"

    @staticmethod
    def _value(cell: str | None, dtype: str, booleans_as: str) -> object:
        if cell is not None and dtype in ("integer", "number"):
            return Decimal(cell)
        if cell is not None and dtype == booleans_as == "boolean":
            return cell.lower() == "true"
        return cell


def read_upload(
    content: bytes, separator: str = ",", encoding: str = "utf-8"
) -> Upload | None:
    """Parse CSV bytes into an ``Upload``, or return ``None`` if the file is unreadable."""
    try:
        records = split_records(
            content.decode(encoding).removeprefix("\ufeff"), separator
        )
    except UnicodeError:
        return None
    if records is None or len(records) < 2 or max(map(len, records)) > len(records[0]):
        return None
    header, *data = records
    padded_records = (record + [""] * (len(header) - len(record)) for record in data)
    return Upload(
        header,
        [
            [None if field in NULL_TOKENS else field for field in record]
            for record in padded_records
        ],
    )


def generate_random_csv(rng: random.Random, separator: str = ",") -> str:
    """Generate a small synthetic CSV file with edge-case values. Some outputs are intentionally malformed."""
    quoting_cases = [f"c{separator}d", "e\nf", "g\r\nh\n\ni", '"']
    value_pools = [
        [
            "1",
            "01",
            "+1",
            "-0",
            "0",
            " 2 ",
            "NA",
            "",
            "12345678901234567890123",
            "12345678901234567890124",
        ],
        [
            "1.0",
            "1",
            "1.",
            ".1e1",
            "10E-1",
            "0.10",
            "1e-1",
            "-.0",
            "0e9",
            "1e400",
            "1e401",
            "nan",
            "\u00a0100",
        ],
        ["true", "TRUE", "False", "null", " None "],
        [
            "a",
            "A",
            "é",
            "😀",
            'x"y',
            "a\\",
            "#b",
            *quoting_cases,
            "j\rk",
            " ",
            "1",
            "\x01",
        ],
        ["", " ", "N/A"],
    ]
    headers = [
        "Name",
        "name",
        "name_2",
        " 2024 Total",
        "",
        "%%%",
        "Số lượng",
        "col_1",
        "A\nB",
        f"x{separator}y",
    ]
    column_pools = rng.choices(value_pools, k=rng.randint(1, 4))

    def format_line(fields: list[str]) -> str:
        def format_field(field: str) -> str:
            needs_quotes = field.startswith('"') or separator in field or "\n" in field
            return (
                '"' + field.replace('"', '""') + '"'
                if needs_quotes or rng.random() < 0.15
                else field
            )

        return separator.join(map(format_field, fields))

    lines = [""] * rng.choice([0, 0, 0, 1, 40]) + [
        format_line(rng.choices(headers, k=len(column_pools)))
    ]
    for _ in range(rng.choice([0, 1, 5, 30, 30])):
        fields = [rng.choice(pool) for pool in column_pools]
        edge_case_lines = [
            "",
            " \t",
            format_line(fields[:-1]),
            '"done"later',
            '"open',
            format_line([*fields, "extra"]),
        ]
        lines += rng.choices(
            [format_line(fields), *edge_case_lines], [200, 8, 8, 12, 2, 1, 1]
        )
    line_ending = rng.choice(["\n", "\r\n"])
    return (
        rng.choice(["", "", "\ufeff"])
        + line_ending.join(lines)
        + rng.choice(["", line_ending])
    )
