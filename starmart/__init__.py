"""starmart: a PySpark library that turns raw retail exports into a checked star schema.

Raw customer, product, calendar and order exports are typed and cleaned
(``operators.staging``), shaped into dimensions, an order fact and a daily
sales mart (``operators.models``), tested with column tests, declared
constraints and statistical checks (``operators.quality``,
``operators.constraints``), repaired or quarantined (``operators.remediation``)
and published (``sources.sinks``).  ``plans`` holds the scheduled jobs that
chain these steps, and ``streaming`` the incremental loaders.
"""

__version__ = "0.1.0"
