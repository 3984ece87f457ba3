"""Column builders for keys, cells and grades.

Every builder returns a JVM-side ``Column`` expression, so the parsing and grading run
inside whole-stage code generation with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker the warehouse writes for a missing dimension attribute.
EMPTY_MARKER = "--EMPTY VALUE DATA--"
# Cell text that means "no value" whatever the unit.
MISSING_CELL = "-"
# Area code of the national total; it is kept in the tables but never graded or ranked.
NATIONAL_AREA_CODE = "00"

# Units and the rule that reads their cells.
DECIMAL_COMMA_UNITS = ("%", "Average")
COUNT_UNIT = "Count"
CURRENCY_UNIT = "Rupiah"
KNOWN_UNITS = (*DECIMAL_COMMA_UNITS, COUNT_UNIT, CURRENCY_UNIT)

# A decimal number: optional minus, digits, optionally a point and digits.
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
# The same with a comma or a point before the decimals.
DECIMAL_COMMA_PATTERN = r"^-?[0-9]+([.,][0-9]+)?\z"
# An integer, optional minus and digits, with points and commas anywhere.
COUNT_PATTERN = r"^[.,]*-?[.,]*[0-9][0-9.,]*\z"
# A key typed as a number in a sheet: "12", "12.0", "1e3", with optional sign.
NUMERIC_KEY_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# The same without an exponent: sign, and the digits before the point without leading zeros.
PLAIN_NUMBER_PATTERN = r"^([+-]?)0*([0-9]*)(?:\.[0-9]*)?\z"

BAD_NUMBER = "bad_number"
UNKNOWN_UNIT = "unknown_unit"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_is_numeric(raw: Column | str) -> Column:
    """True when a key cell holds a number; null and text keys give false."""
    raw = _col(raw)
    return F.coalesce(raw.rlike(NUMERIC_KEY_PATTERN), F.lit(False))


def _integer_text(raw: Column) -> Column:
    """The number in ``raw`` truncated toward zero and written in plain decimal, whatever its
    length. Null for an exponent that makes it longer than 20 digits."""
    digits = F.regexp_extract(raw, PLAIN_NUMBER_PATTERN, 2)
    sign = F.when(F.regexp_extract(raw, PLAIN_NUMBER_PATTERN, 1) == "-", F.lit("-")).otherwise(F.lit(""))
    plain = F.when(digits == "", F.lit("0")).otherwise(F.concat(sign, digits))
    whole = F.regexp_replace(raw.try_cast("decimal(38,18)").cast("string"), r"\..*", "")
    return F.when(raw.rlike(PLAIN_NUMBER_PATTERN), plain).otherwise(F.when(whole == "-0", F.lit("0")).otherwise(whole))


def normalize_area_code(raw: Column | str) -> Column:
    """Canonical area code: the number truncated to an integer, zero-padded to two characters.

    '0' -> '00', '1.0' -> '01', '12' -> '12', '123' -> '123'. Longer codes are never cut.
    Null for a null or non-numeric key; callers reject those rows first.
    """
    raw = _col(raw)
    digits = _integer_text(raw)
    padded = F.lpad(digits, F.greatest(F.length(digits), F.lit(2)), "0")
    return F.when(key_is_numeric(raw), padded)


def normalize_year(raw: Column | str) -> Column:
    """Canonical year text: '2019.0' -> '2019'. Null for a null or non-numeric year."""
    raw = _col(raw)
    return F.when(key_is_numeric(raw), _integer_text(raw))


def cell_is_missing(raw: Column | str) -> Column:
    """A cell with no value: null or exactly '-'."""
    raw = _col(raw)
    return raw.isNull() | (raw == MISSING_CELL)


def _readable(raw: Column, unit: Column) -> tuple[Column, Column, Column, Column, Column]:
    # Patterns match the raw text, so that a cell is rewritten only once, to be read.
    decimal_text = F.replace(raw, F.lit(","), F.lit("."))
    count_text = F.replace(F.replace(raw, F.lit("."), F.lit("")), F.lit(","), F.lit(""))
    is_decimal_unit = unit.isin(*DECIMAL_COMMA_UNITS)
    is_count = unit == COUNT_UNIT
    is_currency = unit == CURRENCY_UNIT
    known = F.coalesce(unit.isin(*KNOWN_UNITS), F.lit(False))
    text = (
        F.when(is_decimal_unit, decimal_text)
        .when(is_count, count_text)
        .when(is_currency, raw)
    )
    matches = (
        F.when(is_decimal_unit, raw.rlike(DECIMAL_COMMA_PATTERN))
        .when(is_count, raw.rlike(COUNT_PATTERN))
        .when(is_currency, raw.rlike(DECIMAL_PATTERN))
        .otherwise(F.lit(False))
    )
    return text, F.coalesce(matches, F.lit(False)), known, is_count, is_currency


def parse_value(raw: Column | str, unit: Column | str) -> Column:
    """Typed value of a raw cell under its indicator's unit.

    '%' and 'Average' read a decimal comma or point ('12,5' -> 12.5); 'Count' drops every
    '.' and ',' and reads an integer ('1.234' -> 1234); 'Rupiah' reads the text as it is
    ('734.500' -> 734.5). Missing cells and cells that fail their rule give null; use
    ``cell_fault`` to tell the two apart. Percentages are not divided by 100.
    """
    raw, unit = _col(raw), _col(unit)
    text, matches, _, _, _ = _readable(raw, unit)
    return F.when(~cell_is_missing(raw) & matches, text.try_cast("double"))


def cell_fault(raw: Column | str, unit: Column | str) -> Column:
    """Why a present cell cannot be read: 'unknown_unit', 'bad_number', or null when fine."""
    raw, unit = _col(raw), _col(unit)
    _, matches, known, _, _ = _readable(raw, unit)
    return (
        F.when(cell_is_missing(raw), F.lit(None).cast("string"))
        .when(~known, F.lit(UNKNOWN_UNIT))
        .when(~matches, F.lit(BAD_NUMBER))
    )


def fill_marker(c: Column | str, marker: str = EMPTY_MARKER) -> Column:
    """Attribute text with nulls replaced by the marker (numbers are kept as their text)."""
    return F.coalesce(_col(c).cast("string"), F.lit(marker))


def grade(
    value: Column | str,
    threshold_a: Column | str,
    threshold_b: Column | str,
    threshold_c: Column | str,
    area_code: Column | str,
    excluded_area: str = NATIONAL_AREA_CODE,
) -> Column:
    """Letter grade: null for a missing value or the excluded area, else the first strict
    ``value > threshold`` among A, B, C, else 'D'. A null threshold never matches."""
    value = _col(value)
    return (
        F.when(value.isNull() | _col(area_code).eqNullSafe(excluded_area), F.lit(None).cast("string"))
        .when(value > _col(threshold_a), F.lit("A"))
        .when(value > _col(threshold_b), F.lit("B"))
        .when(value > _col(threshold_c), F.lit("C"))
        .otherwise(F.lit("D"))
    )


def is_rankable(value: Column | str, area_code: Column | str, excluded_area: str = NATIONAL_AREA_CODE) -> Column:
    """Rows that take part in ranks and quantiles: a value, and not the excluded area."""
    return _col(value).isNotNull() & ~_col(area_code).eqNullSafe(excluded_area)
