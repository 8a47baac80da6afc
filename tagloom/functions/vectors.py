"""Fixed-length vector arithmetic written out element by element.

Higher-order array functions are interpreted row by row; unrolling the dot
product over the known rank keeps it inside generated code.  Elements are
widened to double before multiplying and summed in index order.
"""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(a: Column, b: Column, rank: int) -> Column:
    terms = [a.getItem(i).cast("double") * b.getItem(i).cast("double") for i in range(rank)]
    return reduce(lambda x, y: x + y, terms)


def squared_norm(a: Column, rank: int) -> Column:
    return dot(a, a, rank)


def is_finite_vector(a: Column, rank: int) -> Column:
    checks = []
    for i in range(rank):
        v = a.getItem(i).cast("double")
        checks.append(v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))))
    return (F.size(a) == rank) & reduce(lambda x, y: x & y, checks)
