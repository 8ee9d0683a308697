"""brewline: a PySpark job that turns raw multi-country coffee-sales till logs into feature tables.

Subpackages: ``functions`` (Column builders), ``operators`` (DataFrame steps),
``sources`` (readers, loaders and the text sink), ``plans`` (the jobs and their
queries) and ``streaming`` (the job run continuously on landing files).
"""

__version__ = "0.1.0"
