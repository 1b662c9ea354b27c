"""Sources: staged tables, workbook uploads, zip archives and employee records."""
