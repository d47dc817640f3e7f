"""Spark SQL expression builders.

They take and return SQL strings, which ``selectExpr`` and ``where`` accept directly. A wide
projection therefore costs one JVM call per column instead of one per operator.
"""
