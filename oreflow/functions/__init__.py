"""Column-level transformations that take and return Spark SQL expression strings.

The expressions use only built-in functions, so they run in the JVM. As strings, they work with ``selectExpr``,
``where``, ``pyspark.sql.functions.expr`` and ``spark.sql``, and each is sent to the JVM in a single call::

    orders.selectExpr("id", f"{title_case(clean_text('region'))} AS region")
"""
