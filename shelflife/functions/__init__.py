"""Native Spark expressions for paths, partition values, time arithmetic and common aggregates.

The scalar functions take a column name or SQL expression and return a Spark SQL expression, so they can be nested.
"""
