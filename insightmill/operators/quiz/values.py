"""Column expressions for parsing the numbers, durations and headers in quiz exports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    struct,
    substring_index,
    transform,
    trim,
    when,
)

from insightmill.functions.decimals import canonical
from insightmill.functions.strings import remove_whitespace

# Export formats for numbers, the two components of a duration, and the header of an empty column.
NUMBER_PATTERN = r"\A *-?[0-9]+([.][0-9]+)? *\z"
MINUTES_PATTERN = "([0-5]?[0-9]) mins"
SECONDS_PATTERN = "([0-5]?[0-9]) secs"
UNNAMED_PREFIX = "Unnamed"


def number(text: Column) -> Column:
    """Parse a plain decimal string, optionally space-padded, to the nearest double; return null for anything else."""
    return when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def parse_exact_number(text: Column) -> Column:
    """Parse like ``number``, but return an arbitrary-precision canonical string (see ``functions.decimals``)."""
    return when(text.rlike(NUMBER_PATTERN), canonical(trim(text)))


def parse_full_mark(header: Column) -> Column:
    """Parse the full mark, which is the number after the last slash in a column header."""
    return when(header.contains("/"), number(substring_index(header, "/", -1)))


def seconds(duration_col: str = "time_taken") -> Column:
    """Convert a duration like ``7 mins 12 secs`` to seconds; each component is below 60 and defaults to 0."""
    mins, secs = (
        coalesce(regexp_extract(duration_col, pattern, 1).try_cast("int"), lit(0))
        for pattern in (MINUTES_PATTERN, SECONDS_PATTERN)
    )
    return mins * 60 + secs


def is_fully_parsed(duration_col: str = "time_taken") -> Column:
    """Check whether ``seconds`` parses the entire string; false for ``1 hour 5 mins``, for example."""
    return coalesce(
        col(duration_col).rlike(
            rf"\A({MINUTES_PATTERN}( {SECONDS_PATTERN})?|{SECONDS_PATTERN})\z"
        ),
        lit(False),
    )


def is_named_column(header: Column) -> Column:
    """Check that a header is neither null nor an ``Unnamed`` placeholder."""
    return header.isNotNull() & ~header.startswith(UNNAMED_PREFIX)


def make_cell(header: Column, mark: Column) -> Column:
    """Build one struct element of a ``cells`` array."""
    return struct(header.alias("header"), mark.alias("mark"))


def normalize_cells(*leading_cells: Column) -> Column:
    """Prepend ``leading_cells`` to the row's cells, remove all whitespace from headers and drop unnamed columns."""
    cells = coalesce("cells", array())
    cells = concat(array(*leading_cells), cells) if leading_cells else cells
    normalized = transform(
        cells, lambda cell: make_cell(remove_whitespace(cell["header"]), cell["mark"])
    )
    return F.filter(normalized, lambda cell: is_named_column(cell["header"]))


def deduplicate_by_header(cells_col: str) -> Column:
    """Deduplicate a row's cells by header, keeping the first occurrence."""
    return F.filter(
        cells_col,
        lambda cell, index: array_position(col(cells_col)["header"], cell["header"])
        == index + 1,
    )
