"""Row-level and aggregate expressions, built as Spark SQL strings.

A string reaches the JVM in one call, whereas a ``Column`` tree costs several calls per node, which
adds up to seconds for wide projections. Use the results wherever Spark accepts an expression
(``where``, ``selectExpr``, ``F.expr``), or convert them to columns with ``sql.alias_exprs``.
"""
