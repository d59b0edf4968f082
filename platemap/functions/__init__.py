"""Builders for Spark SQL expression strings.

Every builder takes SQL expressions and returns one, for use in ``selectExpr``, ``where`` and
``F.expr``. The DataFrame jobs and the SQL table functions therefore share one definition of each
expression, and all of them run inside the JVM.
"""
