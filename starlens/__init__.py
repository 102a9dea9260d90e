"""starlens: turn delivered flat award records into a validated star schema and
answer historical questions about it, as Spark DataFrame jobs.

Subpackages:

* ``sources``   reading delivered lines and reading/writing the star tables
* ``functions`` column expressions (cleaning, exact rounding, labels)
* ``operators`` generic DataFrame operators: cleaning, rules, checks, joins,
  skew-safe ordered scans, graph components, sketches
* ``plans``     the award model: loads, checks, profiles and analytical queries
* ``streaming`` continuous loading of landed files with Structured Streaming
"""

__version__ = "0.1.0"
