"""boxoffice: a Spark-native lake and warehouse for a ticket marketplace.

Members list tickets for shows at venues and other members buy them. The
library turns the marketplace's tables and raw landing files into a layered
lake (bronze row-format copies, silver columnar tables, partitioned gold
tables), keeps warehouse tables current with keyed and time-windowed upserts,
checks counts and references, and publishes reports.

Layout:

- ``functions``: column expressions (money, names, months, times, line parsing).
- ``operators``: schema-agnostic DataFrame operators (joins, upserts,
  conformance, checks, graph and sketch algorithms).
- ``sources`` / ``sinks``: readers and writers (JDBC, Avro, Parquet,
  delimited text, catalog registration, atomic table publication).
- ``plans``: the marketplace jobs and reports built from the operators.
- ``streaming``: Structured Streaming jobs over the landing lines.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
