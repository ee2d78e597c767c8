"""ticklens: price-tick analytics and anomaly detection on Apache Spark.

The library reads ticks from a message topic (or a replay of one), scores
every tick against its symbol's trailing window of prices, flags anomalies,
and derives the reports a monitoring team reads: headline figures,
watchlists, trend series, per-symbol statistics and a de-duplicated alert
feed. Every operator is a DataFrame -> DataFrame function planned by
Catalyst; only the streaming scorer's per-symbol state runs in Python.

Package layout:

* ``sources``   - readers and writers: tables, the topic, the result store.
* ``functions`` - Column expressions shared by batch and streaming code.
* ``operators`` - the DataFrame operators (decode, scoring, reports, feed).
* ``streaming`` - Structured Streaming jobs (scorer, live views, alerts).
* ``plans``     - ready-made jobs over a folder of tables, one per report.
"""

__version__ = "0.1.0"
