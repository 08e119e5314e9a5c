"""Column expressions and literal DataFrames shared by the corpus operators. None of them runs Python on executors."""

import json
from collections.abc import Callable, Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ``A-Z`` in ``text``, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def row_key() -> Column:
    """Build a join key that distinguishes texts even when their ``doc_id`` is null or duplicated."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("row_key")


def _evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` only once.

    An alias is not enough: predicate pushdown inlines the expression at every reference, so chaining such steps makes
    the plan grow exponentially.
    """
    return F.transform(F.array(expr), func)[0]


def normalise_weights(weights: Column) -> Column:
    """Divide an array of doubles by its sum."""

    def divide_by_sum(values: Column) -> Column:
        sum_expr = F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
        return _evaluate_once(
            sum_expr, lambda total: F.transform(values, lambda value: value / total)
        )

    return _evaluate_once(weights, divide_by_sum)


def softmax(log_weights: Column) -> Column:
    """Convert an array of log weights to probabilities."""
    return normalise_weights(
        _evaluate_once(
            log_weights,
            lambda logits: F.transform(
                logits, lambda x: F.exp(x - F.array_max(logits))
            ),
        )
    )


def argmax_label(labels: Sequence[str], probabilities: Column) -> Column:
    """Return the label with the highest probability, choosing the first on ties."""
    position = _evaluate_once(
        probabilities, lambda values: F.array_position(values, F.array_max(values))
    )
    return F.element_at(F.lit(list(labels)), position.cast("int"))


def create_literal_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame by embedding driver-side rows in the query plan as a literal."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(struct_type)))
    )
