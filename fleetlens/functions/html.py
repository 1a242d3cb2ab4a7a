r"""Extract tables, rows and cells from machine-generated HTML.

Generated reports are regular enough to parse with regexes, which keeps extraction inside the JVM and
recovers partial data from truncated files. Each pattern is anchored to the end of its previous match
(``\G``), so text with many unclosed tags is scanned once rather than once per tag.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.functions.columns import as_column


def _pattern_until_tag(tag: str) -> str:
    """Build a non-backtracking regex that matches all text up to the next ``<`` followed by ``tag``."""
    return f"(?:[^<]++|<(?!{tag}))*+"


_TABLE_START = "<table "
_CELL_START = r"t[dh][\s>]"
_CLOSED_ROW = rf"\G{_pattern_until_tag('tr')}<tr({_pattern_until_tag('/tr>')})</tr>"
_CLOSED_CELL = rf"\G{_pattern_until_tag(_CELL_START)}<[^>]*+>({_pattern_until_tag('/t[dh]>')})</t[dh]>"
# A "<" with no later ">" is literal text. It is captured with the rest of the cell and restored by the replacement.
_TAG_OR_STRAY_BRACKET = r"<[^>]*+>|(<[^>]*+)"
_FIRST_LINE_TITLE = r"\A(?>[^\n]*?<title>)([^\n]*?)</title>"


def extract_title(html: Column | str) -> Column:
    """Extract the title if it opens and closes on the first line; otherwise return an empty string."""
    return F.regexp_extract(html, _FIRST_LINE_TITLE, 1)


def extract_tables(html: Column | str) -> Column:
    """Split a page into an array of tables, each extending to the start of the next."""
    return F.filter(F.split(html, _TABLE_START), lambda _, index: index > 0)


def extract_rows(table: Column | str) -> Column:
    """Extract a table's rows as an array of HTML strings, skipping unclosed rows."""
    return F.regexp_extract_all(table, F.lit(_CLOSED_ROW), 1)


def extract_cells(row: Column | str) -> Column:
    """Extract a row's header and data cells as an array of HTML strings, skipping unclosed cells."""
    return F.regexp_extract_all(row, F.lit(_CLOSED_CELL), 1)


def cell_text(cell: Column | str) -> Column:
    """Strip tags, commas (thousands separators) and surrounding spaces from a cell. HTML entities are not decoded."""
    without_tags = F.when(
        F.contains(cell, F.lit("<")),
        F.regexp_replace(cell, _TAG_OR_STRAY_BRACKET, "$1"),
    )
    return F.trim(F.replace(without_tags.otherwise(as_column(cell)), F.lit(",")))


def texts_of(row: Column | str) -> Column:
    """Return the text of each cell in a row as an array."""
    return F.transform(extract_cells(row), cell_text)


def parse_table(table: Column | str) -> Column:
    """Parse a table into an array of rows, each an array of cell texts."""
    return F.transform(extract_rows(table), texts_of)


def get_cell_by_header(parsed_table: Column | str, header: str) -> Column:
    """Return the cell under ``header`` in the first data row, or null if the header or row is missing."""
    column_index = F.array_position(F.get(parsed_table, 0), header) - 1
    return F.get(F.get(parsed_table, 1), column_index.cast("int"))


def find_row_by_label(parsed_table: Column | str, label: str) -> Column:
    """Return the first row whose first cell equals ``label``, or null if there is none."""
    return F.get(F.filter(parsed_table, lambda row: F.get(row, 0) == label), 0)
