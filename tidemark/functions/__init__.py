"""Column expressions: time conversion, text, hashing and report formatting.

All are built from ``pyspark.sql.functions`` so they run inside whole-stage
code generation; none is a Python UDF.
"""
