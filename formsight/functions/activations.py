"""Activations, their derivatives and softmax as native column expressions.

NaN follows IEEE rules (it is not treated as positive), null stays null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ACTIVATIONS = ["sigmoid", "relu", "tanh", "leaky_relu"]
DEFAULT_LEAKY_ALPHA = 0.01


def sigmoid(x: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))


def relu(x: Column) -> Column:
    # Spark orders NaN above every number, so NaN > 0 keeps NaN as NaN.
    return F.when(x > 0, x).when(x.isNotNull(), F.lit(0.0))


def tanh(x: Column) -> Column:
    return F.tanh(x)


def leaky_relu(x: Column, alpha: float = DEFAULT_LEAKY_ALPHA) -> Column:
    return F.when(x > 0, x).otherwise(F.lit(alpha) * x)


def activation(kind: str, alpha: float = DEFAULT_LEAKY_ALPHA):
    """The element function for an activation name."""
    if kind == "sigmoid":
        return sigmoid
    if kind == "relu":
        return relu
    if kind == "tanh":
        return tanh
    if kind == "leaky_relu":
        return lambda x: leaky_relu(x, alpha)
    raise ValueError(f"unknown activation {kind!r}; expected one of {ACTIVATIONS}")


def activate_array(scores: Column, kind: str, alpha: float = DEFAULT_LEAKY_ALPHA) -> Column:
    """Apply an activation to every element of a double array; null array gives null."""
    fn = activation(kind, alpha)
    return F.transform(scores.cast("array<double>"), fn)


def softmax_array(scores: Column) -> Column:
    """Row-wise softmax that subtracts the row maximum first, so it never overflows.

    Null array gives null and any null element makes the result null. Any NaN or
    +inf element, or all elements -inf, gives NaN everywhere; a -inf element next
    to finite ones gets 0. An empty array stays empty.
    """
    z = scores.cast("array<double>")
    inf = F.lit(float("inf"))
    shifted = F.zip_with(z, F.array_repeat(F.array_max(z), F.size(z)), lambda x, m: F.exp(x - m))
    normalised = F.aggregate(shifted, F.lit(0.0), lambda acc, x: acc + x,
                             lambda total: F.zip_with(shifted, F.array_repeat(total, F.size(z)),
                                                      lambda e, t: e / t))
    undefined = (F.exists(z, lambda x: F.isnan(x) | (x == inf))
                 | F.forall(z, lambda x: x == -inf))
    return (F.when(z.isNull() | F.exists(z, lambda x: x.isNull()), F.lit(None))
            .when(F.size(z) == 0, z)
            .when(undefined, F.transform(z, lambda x: F.lit(float("nan"))))
            .otherwise(normalised))


def argmax_position(scores: Column) -> Column:
    """1-based position of the first largest element."""
    return F.array_position(scores, F.array_max(scores)).cast("int")
