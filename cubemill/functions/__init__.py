"""Scalar expressions for text, timestamps and trips.

Each function takes and returns Spark SQL strings, for use in ``selectExpr``, ``where`` and
``F.expr``. This sends a whole expression to the JVM in one call, which keeps micro-batch planning
overhead low. None of the functions depends on the session time zone or ANSI mode.
"""
