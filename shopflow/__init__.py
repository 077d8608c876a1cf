"""shopflow: e-commerce clickstream and ad-click analytics on Spark DataFrames.

Batch jobs rank product categories, measure page-flow conversion, profile
sessions and users, and rank ads; streaming jobs keep ad-click totals, a
live leaderboard and a click blacklist. Everything is expressed with the
DataFrame API so Catalyst plans, prunes and pushes filters to the scan.

Layout:
  functions/  column expressions (parsing, keys, text helpers)
  sources/    readers for tables, text logs and click streams
  operators/  DataFrame -> DataFrame transforms, one module per subject
  plans/      whole jobs of (spark, tables_dir) and the result sinks
  streaming/  Structured Streaming jobs and their state functions
"""

__version__ = "0.1.0"
