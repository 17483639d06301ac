"""bodega: Spark jobs for a retail chain's returns warehouse and back-office reports.

The package is a set of Column functions and DataFrame-to-DataFrame transforms
(``functions``, ``operators``), readers and writers kept at the edges
(``sources``, ``sinks``), the end-to-end jobs composed from them (``plans``),
and their continuous forms (``streaming``).
"""

__version__ = "0.1.0"
