"""Strict parsing and exact comparison of numeric strings, and aggregation of monetary amounts."""

from oreflow.functions.sql import matches

# Spark's casts also accept "1d", "0x1p3" and "NaN", so validate strings against these patterns first.
INTEGER = r"[+-]?[0-9]++"
NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_PLAIN_JSON_NUMBER = r"-?[1-9][0-9]*+(?:\.[0-9]++)?"
_ZERO = r"[+-]?[0.]++(?:[eE].*)?"
_AT_MOST_19_DIGITS = r"[+-]?[0.]*+(?:[0-9]\.?){1,19}+[0.]*+(?:[eE].*)?"

# Integer cents are summed in three 20-bit parts at these bit offsets. No part overflows with fewer than 2**43 rows.
_CENT_PART_SHIFTS = {"high": 40, "middle": 20, "low": 0}
_MONEY_FIELDS = (*_CENT_PART_SHIFTS, "rest")


def null_if_not_finite(number: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"CASE WHEN abs({number}) < double('inf') THEN {number} END"


def null_if_negative(number: str) -> str:
    return f"CASE WHEN {number} >= 0 THEN {number} END"


def parse_number(text: str) -> str:
    """Parse a decimal string as a double. Invalid and non-finite values become null."""
    return f"CASE WHEN {matches(text, NUMBER)} THEN {null_if_not_finite(f'double({text})')} END"


def parse_whole_number(text: str) -> str:
    """Parse a string such as "3", "3.0" or "0.3e1" as a bigint, or return null if it isn't an exact 64-bit integer."""
    # This decimal type is lossless for magnitudes of at least 1 with up to 19 significant digits.
    decimal_value = f"try_cast({text} AS DECIMAL(38, 19))"
    return f"""CASE
        WHEN {matches(text, INTEGER)} THEN try_cast({text} AS BIGINT)
        WHEN NOT {matches(text, NUMBER)} THEN NULL
        WHEN {matches(text, _ZERO)} THEN 0
        WHEN {matches(text, _AT_MOST_19_DIGITS)} AND abs(double({text})) >= 1 AND {decimal_value} % 1 = 0
            THEN try_cast({decimal_value} AS BIGINT)
    END"""


def number_identity(text: str) -> str:
    """Canonicalize a numeric string of any length for exact equality comparison.

    The canonical form consists of the sign, significant digits and base-10 exponent: "12.50", "+012.5" and "1.25E1"
    all become "125e2", meaning 0.125 * 10**2.
    """

    def canonicalize(mantissa: str, exponent: str) -> str:
        sign = f"IF(startswith({mantissa}, '-'), '-', '')"
        without_point = f"replace({mantissa}, '.')"
        digits = f"btrim({without_point}, '+-0')"
        prefix_length = f"length({without_point}) - length(trim(LEADING '+-0' FROM {without_point}))"
        power = f"length(substring_index({mantissa}, '.', 1)) - ({prefix_length}) + {exponent}"
        return f"IF(btrim({mantissa}, '+-0.') = '', '0', concat({sign}, {digits}, 'e', string({power})))"

    mantissa, exponent = (
        f"substring_index(lower({text}), 'e', {side})" for side in (1, -1)
    )
    # Exponents over 36 digits overflow the decimal cast, so canonicalize the mantissa and exponent separately.
    fallback = (
        f"concat({canonicalize(mantissa, '0')}, '^', {canonicalize(exponent, '0')})"
    )
    scaled = f"coalesce({canonicalize(mantissa, f'try_cast({exponent} AS DECIMAL(36, 0))')}, {fallback})"
    return f"IF(contains({text}, 'e') OR contains({text}, 'E'), {scaled}, {canonicalize(text, '0')})"


def json_number(text: str) -> str:
    """Normalize a numeric string for JSON, which disallows forms such as "+1", "01", ".5" and "5."."""
    with_leading_digit = rf"regexp_replace({text}, r'(?<![0-9])\.', '0.')"
    normalized = rf"regexp_replace({with_leading_digit}, r'\A\+?(-?)0*(?=[0-9])|\.(?![0-9])', '$1')"
    return f"IF({matches(text, _PLAIN_JSON_NUMBER)}, {text}, {normalized})"


def to_money(amount: str, multiplier: str = "1") -> str:
    """Encode ``amount`` times an integer ``multiplier`` as exact cents, falling back to the double field ``rest``.

    Integer cents sum exactly, so their totals are independent of row order. They are split into parts because three
    bigint sums are cheaper than one decimal sum.
    """
    return _struct(_money_fields(amount, multiplier))


def money_subtotal(amounts: str) -> str:
    """Sum ``to_money`` structs into a partial aggregate that can be summed again."""
    return _struct({name: f"sum({amounts}.{name})" for name in _MONEY_FIELDS})


def money_total(amounts: str) -> str:
    """Sum ``to_money`` structs and return the total as a double."""
    return _sum_fields({name: f"{amounts}.{name}" for name in _MONEY_FIELDS})


def money_sum(amount: str) -> str:
    """Sum numeric amounts using the ``to_money`` representation."""
    return _sum_fields(_money_fields(amount, "1"))


def _money_fields(amount: str, multiplier: str) -> dict[str, str]:
    amount = f"double({amount})"
    rounded = f"rint({amount} * 100)"
    is_exact = f"abs({rounded}) < {2**53} AND abs({rounded} * {multiplier}) < 1e18 AND {rounded} / 100 = {amount}"
    cents = f"IF({is_exact}, bigint({rounded}) * {multiplier}, 0)"
    shifted = {
        name: f"shiftright({cents}, {shift})"
        for name, shift in _CENT_PART_SHIFTS.items()
    }
    # Leave the high part unmasked to preserve the sign.
    masked = {name: f"{shifted[name]} & {2**20 - 1}" for name in ("middle", "low")}
    return shifted | masked | {"rest": f"IF({is_exact}, 0D, {amount} * {multiplier})"}


def _sum_fields(fields: dict[str, str]) -> str:
    parts = (
        f"CAST(sum({fields[name]}) AS DECIMAL(19, 0)) * {2**shift}"
        for name, shift in _CENT_PART_SHIFTS.items()
    )
    return f"(double({' + '.join(parts)}) / 100 + sum({fields['rest']}))"


def _struct(fields: dict[str, str]) -> str:
    return (
        f"struct({', '.join(f'{value} AS {name}' for name, value in fields.items())})"
    )


def percentage(count: str, total: str) -> str:
    """Return ``count`` as a percentage of ``total``, rounded half-even to one decimal, or null if ``total`` is 0."""
    ratio = (
        f"try_divide(CAST({count} AS DECIMAL(19, 0)), CAST({total} AS DECIMAL(19, 0)))"
    )
    return f"double(bround({ratio}, 3) * 100)"
