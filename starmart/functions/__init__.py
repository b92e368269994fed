"""Column expressions: cleaning, parsing, exact rounding and calendar attributes.

Each function takes and returns a :class:`pyspark.sql.Column`, built only from
Spark's own expressions so that it runs inside whole-stage code generation.
"""
