"""Keyed event analytics on Spark.

Composable ``DataFrame -> DataFrame`` operators for line parsing, rolling
aggregates, time / session / count windows, watermarks with allowed lateness,
stateful alerts and connector staging, for batch tables and Structured
Streaming alike.  ``eddy.plans`` binds them to concrete input tables.
"""

__all__ = ["session", "sources", "sinks", "functions", "operators", "plans", "streaming"]
