"""Small combinators for building larger expressions."""

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, exists, transform
from pyspark.sql.types import ArrayType, DataType, StructType


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive expression once per row, however often ``body`` references it."""
    return transform(array(value), body)[0]


def has_null(value: Column, data_type: DataType) -> Column:
    """Return true if the value is null or contains a null at any nesting depth."""
    if isinstance(data_type, StructType):
        return any_of(
            has_null(value[field.name], field.dataType) for field in data_type
        )
    if isinstance(data_type, ArrayType):
        return value.isNull() | exists(
            value, lambda item: has_null(item, data_type.elementType)
        )
    return value.isNull()
