"""Scalar functions implemented as Spark SQL expression builders.

Each builder takes SQL expressions and returns one, for use in ``selectExpr`` or ``F.expr``.
A mapping expands to thousands of expression nodes; passing them as SQL strings takes a single
JVM call instead of one call per node.
"""
