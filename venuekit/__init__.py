"""venuekit: turn stored listing pages and raw venue listings into a clean venue table with Spark.

The package is organised by role:

* ``functions`` - column expressions (address standardisation, text cleanup, URL encoding) and the
  small HTML helper that runs inside ``mapInPandas`` tasks;
* ``sources`` - readers and writers: the input tables, CSV stage files and the versioned venue store;
* ``operators`` - DataFrame -> DataFrame steps (cleaning, deduplication, extraction, enrichment,
  reconciliation, quality reports, analytics);
* ``plans`` - end-to-end jobs that chain operators over whole tables;
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
