"""Column expressions that several operators share. None of them starts Python on an executor."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"


def text_or_empty(name: str) -> Column:
    """A text column with null as the empty text."""
    return F.coalesce(F.col(name), F.lit(""))


def document_key() -> Column:
    """Identifies a document in joins even where ids are null or reused. Only repeated rows share a key."""
    return F.struct("doc_id", F.xxhash64("text").alias("version"))


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once even if the body uses it inside an array function."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """The running totals of an array of non-negative integers or, given ``F.greatest``, its running maxima.

    Each step doubles the stretch that an element covers. Appending result after result would take quadratic time.
    """

    def reach_back(results: Column, distance: Column) -> Column:
        return F.transform(
            results,
            lambda own, at: combine(
                own, F.coalesce(F.get(results, at - distance), F.lit(0))
            ),
        )

    def scan(start: Column) -> Column:
        steps = F.sequence(F.lit(0), F.log2(F.size(start) + 1).cast("int"))
        return F.aggregate(
            F.transform(steps, lambda step: F.pow(2, step).cast("int")),
            start,
            reach_back,
        )

    return bind_once(numbers, scan)
