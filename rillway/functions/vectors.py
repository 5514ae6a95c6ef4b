"""Column expressions for vectors stored as numeric arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rillway.functions.columns import ColumnOrName
from rillway.functions.numbers import is_finite


def is_valid_vector(vector: ColumnOrName, dimensions: int) -> Column:
    """Return whether the vector is nonzero and has exactly ``dimensions`` elements, all finite and non-null."""
    min_value = F.array_min(vector)
    max_value = F.array_max(vector)
    is_complete = (F.array_size(vector) == dimensions) & F.forall(
        vector, lambda value: value.isNotNull()
    )
    return (
        is_complete
        & is_finite(min_value)
        & is_finite(max_value)
        & ((min_value != 0) | (max_value != 0))
    )
