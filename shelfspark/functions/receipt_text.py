"""Line patterns for point-of-sale (POS) logs, and expressions that parse their fields.

A receipt looks like this, omitting banners, separators, payments and tax lines::

     : 03-01-25/16:26:45 R3DB/00001/2/BVL         header: timestamp and receipt code
    0729441 KRETEK FILTER 12'S **                 name: code, name and excise marker
      #    2     19.000     500       37.500      quantity: units, price, discount, total
           Potongan :   2 x  -1.000     -2.000    promotion on the item above
    TOTAL               :             35.500      total
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfspark.functions.text import trim

LOG_SUFFIX = ".TXT"
EXCISE_MARKER = "**"

# Two-digit years at or above this value are parsed as 19xx.
_CENTURY_PIVOT = "69"


@dataclass(frozen=True)
class LinePattern:
    """A regex for one line type, and a substring (``telltale``) that every matching line contains.

    The substring acts as a prefilter, so most lines skip the much slower regex.
    """

    telltale: str
    pattern: str

    @property
    def _unicode_pattern(self) -> str:
        return self.pattern.replace(r"\s", r"\p{IsWhite_Space}").replace(
            r"\S", r"\P{IsWhite_Space}"
        )

    def fits(self, line: Column) -> Column:
        """Return whether ``line`` matches this pattern."""
        return line.contains(self.telltale) & line.rlike(self._unicode_pattern)

    def field(self, line: Column, group_index: int = 1) -> Column:
        """Extract a capture group (1-based) from a matching line."""
        return F.regexp_extract(line, self._unicode_pattern, group_index)


# Line types printed by POS terminals. \s matches Unicode whitespace.
HEADER = LinePattern("/", r"^\s*:\s*(\d\d-\d\d-\d\d/\d\d:\d\d:\d\d)\s+(\S+)")
NAME = LinePattern("", r"^\s*(\d+)\s+(\S(?:.*\S)?)")
QUANTITY_LINE = LinePattern("#", r"^\s*#\s+\d+\s+[\d.]+\s+[\d.]+\s+[\d.]+\s*$")
QUANTITY_LINE_PREFIX = LinePattern("#", r"^\s*#")
PROMOTION = LinePattern("Potongan", r"Potongan\s*:\s*\d+\s*x\s*-?[\d.]+\s+-?([\d.]+)")
TOTAL = LinePattern("TOTAL", r"^\s*TOTAL(?: BELANJA)?\s*:\s*(-?[\d.]+)\s*$")

_QUANTITY_FIELDS = ("units", "unit_price", "discount", "total")


def is_log_file(path: Column) -> Column:
    """Return whether a path relative to the log folder is a log, not a backup or in a subfolder."""
    return path.endswith(LOG_SUFFIX) & ~path.contains("/")


def station(path: Column) -> Column:
    """Extract the POS terminal id: the log's file name without suffix, up to the first ``-``."""
    return F.substring_index(F.left(path, F.length(path) - len(LOG_SUFFIX)), "-", 1)


def build_receipt_uid(
    source_file: Column | str, transaction_id: Column | str
) -> Column:
    """Build a receipt key that is unique across files, since receipt codes reset daily."""
    return F.concat(source_file, F.lit("::"), transaction_id)


def parse_amount(raw_amount: Column) -> Column:
    """Parse an amount such as ``-12.500`` as whole rupiah. Amounts without digits parse as 0."""
    # Appending ".0" makes "" and "-" parse as zero.
    decimal_str = F.concat(F.replace(raw_amount, F.lit(".")), F.lit(".0"))
    return decimal_str.try_cast("decimal(20, 0)").try_cast("bigint")


def parse_header_timestamp(raw_timestamp: Column) -> Column:
    """Parse a header's ``DD-MM-YY/HH:MM:SS`` timestamp, returning null if it is invalid."""
    century = F.when(
        F.substring(raw_timestamp, 7, 2) >= _CENTURY_PIVOT, "19"
    ).otherwise("20")
    year_first = F.regexp_replace(raw_timestamp, "^(..)-(..)-(..)/", "$3-$2-$1 ")
    return F.concat(century, year_first).try_cast("timestamp_ntz")


def strip_excise_marker(name: Column) -> Column:
    """Remove one trailing excise marker from an already trimmed name."""
    stripped_name = trim(F.left(name, F.length(name) - len(EXCISE_MARKER)))
    return F.when(name.endswith(EXCISE_MARKER), stripped_name).otherwise(name)


def split_quantity_fields(line: Column) -> Column:
    """Split a quantity line into an array of four numeric strings for ``parse_quantity_field``."""
    return F.regexp_extract_all(line, F.lit(r"[\d.]+"), 0)


def parse_quantity_field(fields: Column, field_name: str) -> Column:
    """Parse ``units``, ``unit_price``, ``discount`` or ``total`` from a quantity line's fields."""
    return parse_amount(fields[_QUANTITY_FIELDS.index(field_name)])


def sum_promotions(lines: Column) -> Column:
    """Sum the promotion amounts in an array of lines."""
    return F.aggregate(
        F.filter(lines, PROMOTION.fits),
        F.lit(0).cast("bigint"),
        lambda acc, line: acc + parse_amount(PROMOTION.field(line)),
    )


def extract_printed_total(lines: Column) -> Column:
    """Return the amount charged on the first total line, or null if there is none."""
    return parse_amount(TOTAL.field(F.get(F.filter(lines, TOTAL.fits), 0)))


def find_line_offsets(lines: Column, pattern: LinePattern) -> Column:
    """Return the 0-based offsets of the lines that match ``pattern``."""
    return F.array_compact(
        F.transform(lines, lambda line, offset: F.when(pattern.fits(line), offset))
    )


def split_sections(lines: Column, offsets: Column) -> Column:
    """Split an array of lines into sections, starting a new one at each of ``offsets``.

    Each section is a struct of ``offset``, ``lines`` and the preceding line, ``above``. The first
    section holds the lines before the first offset and may be empty.
    """
    return F.zip_with(
        F.array_prepend(offsets, 0),
        F.array_append(offsets, F.size(lines)),
        lambda start, stop: F.struct(
            start.alias("offset"),
            F.slice(lines, start + 1, stop - start).alias("lines"),
            F.get(lines, start - 1).alias("above"),
        ),
    )
