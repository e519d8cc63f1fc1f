"""Study-cost versus job-pay warehouse, built as Spark DataFrame jobs.

The package reads education-cost rows and paginated job-search responses,
lands and stages the raw data, converts salaries to US dollars and builds a
star schema of six dimensions and two facts, plus reports, data-quality
checks, incremental loads, streaming monitors and small learned models over
the same tables.

Layout:

* ``functions``  - Column expressions (parsing, money, dates, URLs).
* ``operators``  - DataFrame -> DataFrame building blocks (first-seen
  distinct, distributed dense numbering, null-safe lookups).
* ``sources``    - readers and writers (Parquet tables, CSV, landed files,
  the page fetcher, warehouse sinks).
* ``plans``      - the table builders and jobs users call.
* ``streaming``  - Structured Streaming jobs over landed pages and postings.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
