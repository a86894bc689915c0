"""gradewell: clean nutrition tables, train and apply boosted-tree grade classifiers on Spark.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst prunes columns, pushes filters into the Parquet scan and
keeps the work inside whole-stage code generation. Python runs only inside
Arrow-batched tasks (tree training histograms and large-model scoring).
"""

__version__ = "0.1.0"
