"""roadpulse: road-traffic sensor analytics on Spark.

Sensors report an intensity estimate (cars per hour) about once per second.
The package cleans raw readings, computes per-sensor tumbling-window statistics
and a local least-squares trend per window, guards each run with logged
data-quality checks, prepares month-long "virtual sensor" series from raw CSV
exports, and answers reporting and monitoring queries over the results.

Everything is a composable DataFrame transformation; only the modules in
``sources``, ``plans`` and ``streaming`` run Spark actions.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
