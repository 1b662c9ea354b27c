"""Column -> Column functions: names, serial dates, periods, numbers and grid rows."""

from sheetwright.functions.grid import (cell, field_by_layout, header_type, letter,
                                        row_signature)
from sheetwright.functions.names import full_name, split_name
from sheetwright.functions.numbers import daily_cost, hourly_rate, parse_double, parse_whole
from sheetwright.functions.periods import fill_template, fortnight, year
from sheetwright.functions.serials import (date_to_serial, is_plain_serial, is_serial_number,
                                           serial_to_date)

__all__ = [
    "cell", "field_by_layout", "header_type", "letter", "row_signature", "full_name",
    "split_name", "daily_cost", "hourly_rate", "parse_double", "parse_whole", "fill_template",
    "fortnight", "year", "date_to_serial", "is_plain_serial", "is_serial_number",
    "serial_to_date",
]
