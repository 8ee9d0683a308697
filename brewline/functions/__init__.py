"""Column builders: each returns a ``pyspark.sql.Column`` made of Spark built-ins."""
