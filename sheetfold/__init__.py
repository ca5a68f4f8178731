"""sheetfold: consolidate messy marketplace report exports with Spark.

The library turns a listing of uploaded spreadsheet files plus their decoded
rows into clean keyword tables, product records, monthly category totals,
rankings, quality reports and an audited review trail.  Every operator is a
function from DataFrames to DataFrames; rule vocabularies (header aliases,
category terms, platform markers) are supplied as tables.
"""

__version__ = "0.1.0"
