"""Row-level expression builders.

Except for the two Arrow functions in ``bodies``, each takes and returns Spark SQL strings, so they
can be nested in higher-order functions and passed directly to ``selectExpr``, ``where`` or
``expr``. A large expression needs one JVM call as a string, but hundreds as ``Column`` objects.
"""
