"""Choosing labelled rows to learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def class_shares(counts: dict, most: int) -> dict:
    """The share of each class's rows to take, so that about ``most`` rows come together.

    All classes have the same number of rows to give; what a smaller one can't give, the others share.
    """
    shares, left = {}, most
    for done, (name, n) in enumerate(sorted(counts.items(), key=lambda x: x[1])):
        taken = min(n, left / (len(counts) - done))
        shares[name] = taken / n
        left -= taken
    return shares


def sample_by_class(rows: DataFrame, label: str, most: int) -> tuple[DataFrame, dict]:
    """About ``most`` of the rows, rare classes in full, and the number of rows of each class in all.

    A hash of all columns but maps chooses, so reruns agree and the copies of a text are chosen one by one if they have an id.
    """
    counts = {x[0]: x[1] for x in rows.groupBy(label).count().collect()}
    if sum(counts.values()) <= most:
        return rows, counts
    shares = F.create_map(*[F.lit(x) for pair in class_shares(counts, most).items() for x in pair])
    columns = [name for name, kind in rows.dtypes if "map<" not in kind]
    place = F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))
    return rows.where(place < shares[F.col(label)]), counts
