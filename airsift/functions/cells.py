"""SQL expressions for splitting CSV lines and validating cell values."""

from airsift.functions import sql_string_list

# Strings that represent a missing value in sensor exports.
BLANK_CELLS = ("", "NA", "N/A", "NaN", "null")

_DECIMAL_NUMBER = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_CELL_AFTER_COMMA = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'


def split_cells(line: str) -> str:
    """Split a CSV line into cells without trimming. Quoted cells may contain commas, and ``""`` escapes a quote."""
    cells = f"regexp_extract_all(concat(',', {line}), r'{_CELL_AFTER_COMMA}', 1)"
    unquoted = """IF(cell LIKE '"%"', replace(substr(cell, 2, length(cell) - 2), '""', '"'), cell)"""
    return f"""IF(contains({line}, '"'), transform({cells}, cell -> {unquoted}), split({line}, ','))"""


def is_blank(cell: str) -> str:
    """Check whether a cell is null or a missing-value marker."""
    return f"({cell} IS NULL OR {cell} IN ({sql_string_list(BLANK_CELLS)}))"


def is_decimal_number(cell: str) -> str:
    """Check for digits with an optional sign, point and exponent. A cast would also accept ``7d`` or ``inf``."""
    return f"{cell} RLIKE r'{_DECIMAL_NUMBER}'"
