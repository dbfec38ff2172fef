"""almanac: Spark jobs for weather observations, labor statistics, books and chart tables.

Every public job is a function from DataFrames (or a table folder) to a
DataFrame. No table is collected inside a job (a few read back one-row
aggregates such as a size or a range while planning); the caller decides
whether to ``show``, ``collect`` or write the result.

Subpackages:

* ``sources``   - parsers for the raw layouts (fixed-width, CSV, TSV, sheets, text)
* ``functions`` - reusable column expressions (strict parsing, colour scales, tokens)
* ``operators`` - generic DataFrame operators (histograms, blocked ordering,
                  containment joins, parsed filters, chart tables)
* ``plans``     - the end-to-end jobs, one function per result table
* ``streaming`` - Structured Streaming versions of the ingest and counting jobs
* ``sinks``     - snapshot table writers and a keyed merge table
* ``cli``       - run any job by name against a folder of tables
"""

__all__ = ["session"]
