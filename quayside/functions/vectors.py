"""Sparse Spark ML vectors built from columns, without sending rows to Python.

Spark only converts arrays to dense vectors. However, Parquet stores a vector as a plain struct, so a
struct written with the same schema can be read back as a vector.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPARSE = 0


def sparse_vector_fields(size: Column, indices: Column, values: Column) -> Column:
    """Build the struct representation of a sparse vector. ``indices`` must be in ascending order."""
    schema = "struct<type:tinyint,size:int,indices:array<int>,values:array<double>>"
    return F.struct(F.lit(_SPARSE), size, indices, values).cast(schema)
