"""Parse coded string columns. Matching is exact: no trimming or case folding, and only ASCII digits are numeric."""

from collections.abc import Iterable, Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    left,
    lit,
    octet_length,
    substring_index,
    translate,
    when,
)


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def _map_codes(
    code: Column, mapping: Mapping[str, str | int], default: Column
) -> Column:
    (first_code, first_value), *remaining = mapping.items()
    cases = when(code == first_code, first_value)
    for other_code, value in remaining:
        cases = cases.when(code == other_code, value)
    return cases.otherwise(default)


def recode(code: Column, mapping: Mapping[str, str]) -> Column:
    """Cast a code to string and apply ``mapping``. Unmapped values and nulls pass through."""
    text = code.cast("string")
    return _map_codes(text, mapping, text)


def code_to_number(code: Column, mapping: Mapping[str, int]) -> Column:
    """Map a code to an integer. Unmapped integers such as ``3``, ``03`` or ``3.0`` are cast; the rest become null."""
    # Fast path: most codes are a single digit, which is much cheaper to check than a regex.
    is_digit = (octet_length(code) == 1) & code.between("0", "9")
    integer_text = when(is_digit, code).when(
        is_full_match(code, r"-?[0-9]{1,9}(?:\.0)?"), substring_index(code, ".", 1)
    )
    return _map_codes(code, mapping, integer_text.try_cast("int"))


def parse_start_year(school_year: Column, usual: Iterable[int] = ()) -> Column:
    """Parse the start year: 2021 for ``2021-2022``, ``2021-22`` or ``2021``, and null for unrecognised formats.

    ``usual`` lists common years that skip the regex match. It is an optimisation and does not affect the result.
    """
    prefix = substring_index(school_year, "-", 1)
    is_common_year = prefix.isin([str(year) for year in usual if 1000 <= year <= 9999])
    return when(
        is_common_year | is_full_match(prefix, "[0-9]{4}"),
        left(school_year, lit(4)).try_cast("int"),
    )
