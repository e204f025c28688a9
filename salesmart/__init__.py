"""salesmart: a PySpark sales warehouse and analytics library.

Cleans ERP snapshots, conforms them into a star schema, and answers analytic, validation, mining and
reporting questions on it. Every job takes and returns Spark DataFrames.
"""

__version__ = "0.1.0"
