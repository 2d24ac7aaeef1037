"""ledgerline: turn messy yearly sales workbooks into one trustworthy fact table on Spark.

The library is a set of composable ``DataFrame -> DataFrame`` functions:

* ``sources``   -- read the delivery manifest, bind workbook headers, ingest lines, parse CSV exports
* ``operators`` -- cleaning steps, quality counters, KPIs, trends, reports, profiling, defect injection
* ``sinks``     -- warehouse table, CSV export, report publishing
* ``plans``     -- the assembled batch job and one runnable job per report
* ``streaming`` -- the same cleaning kept current as deliveries land
"""

__version__ = "0.1.0"
