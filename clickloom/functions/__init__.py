"""Low-level helpers for SQL expressions and Arrow batches.

``sql``, ``text`` and ``numeric`` take and return Spark SQL expression strings, for use with
``selectExpr`` and ``functions.expr``. This way a 40-column projection takes 40 Py4J calls instead
of thousands.

The other modules process Arrow batches on executors, covering operations with no Spark built-in:
TFRecord framing, Example serialization, and the loss aggregates for a training pass.
"""
