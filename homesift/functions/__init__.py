"""Scalar expression builders. Each takes and returns Spark SQL expression strings.

They use only built-in functions, so rows never leave the JVM. SQL strings are used instead of
``Column`` objects because a string reaches the JVM in one call, whereas a column tree takes several
calls per node. For a wide projection that costs seconds on every micro-batch. Pass the result to
``selectExpr`` or ``functions.expr``.
"""
