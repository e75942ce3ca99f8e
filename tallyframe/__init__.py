"""tallyframe: Spark operators for cumulative counts reported per location.

The package turns wide, one-column-per-day feeds of running totals into a
validated long table, rolls it up by country and globally, resolves landed
restatements, and answers reporting queries.  Every operator is a
``DataFrame -> DataFrame`` function built from Spark's own expressions, so
Catalyst plans it and the work runs on executors.

Subpackages:

* ``functions``  - column expressions (parsing, names, rates, tokens)
* ``sources``    - readers for feeds, restatements, aliases, JDBC
* ``operators``  - reshaping, series, rollups, quality rules, reports
* ``plans``      - composed jobs, publishing and one function per query
* ``streaming``  - Structured Streaming jobs over landed restatements
"""

__version__ = "0.1.0"
