"""Fuse phone motion readings and classify activities on Apache Spark.

``functions``  column expressions
``sources``    I/O for Parquet tables, incoming CSV files and the transactional store
``operators``  DataFrame transformations
``plans``      end-to-end jobs, from input directories to results
``streaming``  streaming jobs
"""

__version__ = "0.1.0"
