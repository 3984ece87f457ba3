"""panelhouse: a Spark engine that turns hand-kept yearly indicator sheets into a star schema.

The library is a set of ``DataFrame -> DataFrame`` transforms and ``Column`` builders.
``panelhouse.plans`` wires them into the warehouse jobs; every job function takes a
``SparkSession`` and the folder that holds the input tables.
"""

from panelhouse.errors import LoadCheckError

__all__ = ["LoadCheckError"]
