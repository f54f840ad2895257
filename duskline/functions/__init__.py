"""SQL expression builders for text parsing, vocabularies, solar time, distances and probabilities.

Each takes and returns Spark SQL strings for use with ``selectExpr``, ``where`` or ``F.expr``. A whole expression then
needs one JVM call, whereas the Column API makes several per operator, which takes seconds on a wide table.
"""
