"""Column expressions for parsing CSV lines with an unknown number of cells.

Spark's built-in CSV functions require a schema up front and cannot report whether a line has too few
cells, too many or an unclosed quote. Each input file has its own header, and these errors determine
how the input is handled.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat,
    element_at,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    when,
)

from cartflow.functions.fields import ColumnOrName, column

# Use possessive quantifiers to match cells of any length without backtracking.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_CELL_AFTER_COMMA = rf',((?:"{_QUOTED_TEXT}"?)?+[^,]*+)'
_OUTER_QUOTES = rf'^"({_QUOTED_TEXT})"?'
_UNCLOSED_QUOTED_CELL = rf'^"{_QUOTED_TEXT}\z'


def _extract_raw_cells(line: Column) -> Column:
    return regexp_extract_all(concat(lit(","), line), lit(_CELL_AFTER_COMMA))


def _unquote_cell(cell: Column) -> Column:
    unquoted = replace(regexp_replace(cell, _OUTER_QUOTES, "$1"), lit('""'), lit('"'))
    return when(cell.startswith('"'), unquoted).otherwise(cell)


def cells(line: ColumnOrName) -> Column:
    """Split a line into untrimmed cells. Quotes are escaped by doubling, not by backslashes."""
    line = column(line)
    unquoted_cells = transform(_extract_raw_cells(line), _unquote_cell)
    return when(line.contains('"'), unquoted_cells).otherwise(split(line, ","))


def cell_count(line: ColumnOrName) -> Column:
    """Count the cells in a line without the cost of unquoting them."""
    line = column(line)
    comma_count = octet_length(line) - octet_length(replace(line, lit(",")))
    return when(line.contains('"'), size(_extract_raw_cells(line))).otherwise(
        comma_count + 1
    )


def has_open_quote(line: ColumnOrName) -> Column:
    """Check whether the line ends inside a quoted cell."""
    line = column(line)
    return line.contains('"') & element_at(_extract_raw_cells(line), -1).rlike(
        _UNCLOSED_QUOTED_CELL
    )


def header_index(name: str, header_cells: Column) -> Column:
    """Return the zero-based index of a column name in the header, or -1 if it is missing."""
    return (array_position(header_cells, name) - 1).cast("int")
