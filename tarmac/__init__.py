"""tarmac: a PySpark engine that turns raw delimited exports into a checked star schema.

The package has four layers:

* ``functions``  - column expressions: null tokens, stripping, strict and lenient casts.
* ``operators``  - DataFrame operators: ordered quarantine rules, integrity checks,
  dense numbering, column profiles and report helpers.
* ``sources``    - readers and writers: Parquet and delimited exports, Windows-1252
  decoding, layered table storage, the Parquet lake and CSV snapshots.
* ``plans``      - the airport-operations pipeline composed from the above: cleansing
  recipes, the star schema, integrity audits, reports, forecasts and end-to-end jobs.
* ``streaming``  - incremental versions of the arrival cleansing and the flight fact.
"""

__version__ = "0.1.0"
