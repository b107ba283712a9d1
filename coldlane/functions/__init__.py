"""Column expressions for parsing source strings and applying business rules.

Each function takes column names or Spark SQL expressions as strings and builds a native Spark
expression, so the rules run in the JVM and work in both batch and streaming queries.
"""
