"""Array expressions that run in near-linear time in the array length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    The optimizer inlines a named column into the lambdas that use it, where it would be
    re-evaluated for every element. It never inlines a lambda's own argument.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, such as a running sum, in log2(n) doubling steps."""
    last_step = F.log2(F.greatest(F.size(values), F.lit(1))).cast("int")
    strides = F.transform(
        F.sequence(F.lit(0), last_step), lambda k: F.pow(2, k).cast("int")
    )

    def apply_stride(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    return F.aggregate(strides, values, apply_stride)


def slice_array(values: Column, start: Column, length: Column | int) -> Column:
    """Slice an array from a 0-based start. In a lambda, ``slice`` would copy the whole array."""
    return F.transform(F.array_repeat(F.lit(0), length), lambda _, k: values[start + k])


def previous(values: Column, index: Column, default: int = 0) -> Column:
    """Return the element before a 0-based index, or ``default`` if there is none."""
    return F.coalesce(F.get(values, index - 1), F.lit(default))
