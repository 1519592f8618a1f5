"""Multi-select answers: which known task options an answer contains."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The task options used as features, in the order they are matched.
SURVEY_OPTIONS = [
    "Math computations",
    "Writing or debugging code",
    "Data processing or analysis",
    "Explaining complex concepts simply",
]

MULTI_SELECT_QUESTIONS = ["best_tasks", "subopt_tasks"]


def chooses(c: Column, option: str) -> Column:
    """True when the answer holds the option as a case-sensitive substring; false for null."""
    return F.coalesce(c.contains(option), F.lit(False))


def chosen_options(c: Column, options: list[str] = SURVEY_OPTIONS) -> Column:
    """The options found in the answer, in the order of ``options``."""
    return F.filter(F.array(*[F.lit(o) for o in options]),
                    lambda o: F.coalesce(c.contains(o), F.lit(False)))


def option_flags(c: Column, classes: list[str]) -> list[Column]:
    """One 0.0/1.0 flag per class, in class order."""
    return [F.when(chooses(c, o), 1.0).otherwise(0.0) for o in classes]
