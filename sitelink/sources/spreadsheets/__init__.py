"""Read spreadsheet files as rows of text cells.

Spark has no spreadsheet data source, so executors decode one file at a time with the standard
library. All later steps, starting with header detection, use Spark operators.
"""
