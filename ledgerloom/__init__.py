"""ledgerloom: daily bronze-to-silver analytics for bank, power and repository data on Spark.

Sub-packages:
  sources    readers and writers (ZIP/CSV/JSON/TSV/JDBC, dated snapshots, HTML cards)
  functions  column expressions shared by the jobs (rounding, text cleaning, parsing)
  operators  reusable DataFrame -> DataFrame steps (frequency tables, top-k, merges, checks)
  plans      the bank, power and repository analyses, reports and daily jobs
  streaming  Structured Streaming variants of the landing and reporting jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
