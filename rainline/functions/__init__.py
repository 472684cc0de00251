"""Column expressions shared by the readers and operators.

Everything here returns a :class:`pyspark.sql.Column` built from built-in Spark
functions, so the expressions run inside the JVM under whole-stage codegen.
"""
