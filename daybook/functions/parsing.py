"""Strict parsing of raw text fields. Values that do not match the expected format become null."""

from __future__ import annotations

from pyspark.sql.types import DateType, DecimalType, IntegerType, LongType, StringType

from daybook.sources.schema import Field

EARLIEST_DATE = "1900-01-01"


def parse_field_sql(text: str, field: Field) -> str:
    """Build SQL that parses the SQL expression ``text`` as a value of ``field``, or null if it is invalid.

    Spark's casts alone are too permissive: they accept exponents, signs, non-ASCII digits and dates
    without a day, and round off excess decimal places. The format is therefore validated first.
    """
    match field.type:
        case DateType():
            dmy_to_iso = f"concat_ws('-', substr({text}, 7), substr({text}, 4, 2), substr({text}, 1, 2))"
            iso_date = f"""
                CASE WHEN {_full_match_sql(text, "[0-9]{4}-[0-9]{2}-[0-9]{2}")} AND {text} >= '{EARLIEST_DATE}'
                     THEN {text}
                     WHEN {_full_match_sql(text, "[0-9]{2}[.][0-9]{2}[.][0-9]{4}")} AND {dmy_to_iso} >= '{EARLIEST_DATE}'
                     THEN {dmy_to_iso} END
            """
            return f"try_cast({iso_date} AS date)"
        case StringType():
            return (
                f"IF(length({text}) <= {field.max_length}, {text}, NULL)"
                if field.max_length
                else text
            )
        case LongType():
            pattern = "[0-9]{1,18}"
        case IntegerType():
            pattern = "[0-9]{1,9}"
        case DecimalType(precision=precision, scale=scale):
            pattern = f"-?[0-9]{{1,{precision - scale}}}([.][0-9]{{1,{scale}}})?"
        case _:
            raise TypeError(
                f"no text form is agreed for {field.name} of type {field.type.simpleString()}"
            )
    return f"IF({_full_match_sql(text, pattern)}, try_cast({text} AS {field.type.simpleString()}), NULL)"


def is_header_sql(line: str, columns: list[str], separator: str) -> str:
    """Build SQL that checks whether a line is a header of exactly these columns, ignoring ASCII case only."""
    return _full_match_sql(line, f"(?i) *{f' *{separator} *'.join(columns)} *")


def _full_match_sql(text: str, pattern: str) -> str:
    # Unlike $, the \z anchor does not match before a trailing newline.
    return rf"{text} RLIKE r'\A{pattern}\z'"
