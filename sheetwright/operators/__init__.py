"""DataFrame -> DataFrame operators that Spark has no single built-in for."""

from sheetwright.operators.components import connected_components
from sheetwright.operators.dedupe import keep_first, ranked
from sheetwright.operators.fill_down import fill_down
from sheetwright.operators.joins import join_null_safe
from sheetwright.operators.running import running_totals
from sheetwright.operators.sequence import sequence_numbers
from sheetwright.operators.sets import combine, distinct_values

__all__ = [ "combine", "distinct_values",
           "connected_components", "keep_first", "ranked", "fill_down",
           "join_null_safe", "running_totals", "sequence_numbers"]
