"""Sales attribution for multi-channel sellers, on Apache Spark.

Reads order, advertising and stock-out exports and produces daily and monthly reports that attribute
every unit to one of seven sales types. The main entry point is `salesmix.plans.flow.SalesPipeline`.
"""

__version__ = "0.1.0"
