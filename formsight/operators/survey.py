"""Survey responses: completeness, option classes and feature vectors."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formsight.functions.missing import is_missing
from formsight.functions.options import MULTI_SELECT_QUESTIONS, SURVEY_OPTIONS, chooses, option_flags
from formsight.functions.ratings import parse_rating
from formsight.runtime import collect_bounded, freeze

FEATURE_RATINGS = ["academic", "subopt_freq"]


def completeness(df: DataFrame, columns: list[str] | None = None) -> Column:
    """True when no column is missing and both feature ratings parse.

    String columns are missing when null, empty or a missing-value token; other
    columns when null.
    """
    types = dict(df.dtypes)
    columns = columns or df.columns
    checks = [~is_missing(F.col(c)) if types[c] == "string" else F.col(c).isNotNull()
              for c in columns]
    checks += [parse_rating(F.col(c)).isNotNull() for c in FEATURE_RATINGS]
    return reduce(lambda a, b: a & b, checks)


def complete_rows(df: DataFrame) -> DataFrame:
    """Rows with every column present and both feature ratings parseable."""
    return df.filter(completeness(df))


def fit_option_classes(df: DataFrame, questions: list[str] = MULTI_SELECT_QUESTIONS,
                       options: list[str] = SURVEY_OPTIONS) -> dict[str, list[str]]:
    """Per question, the options chosen in at least one row, sorted by code point.

    One aggregation pass; only a row of booleans reaches the driver.
    """
    aggs = [F.max(chooses(F.col(q), o).cast("int")).alias(f"{qi}_{oi}")
            for qi, q in enumerate(questions) for oi, o in enumerate(options)]
    row = collect_bounded(df.agg(*aggs), 1, "option classes")[0]
    return {q: sorted(o for oi, o in enumerate(options) if row[f"{qi}_{oi}"] == 1)
            for qi, q in enumerate(questions)}


def feature_vector(classes: dict[str, list[str]]) -> Column:
    """[academic, subopt_freq, flags of each multi-select question in class order]."""
    ratings = [parse_rating(F.col(c)).cast("double") for c in FEATURE_RATINGS]
    flags = [f for q in MULTI_SELECT_QUESTIONS for f in option_flags(F.col(q), classes[q])]
    return F.array(*ratings, *flags)


def survey_examples(responses: DataFrame, id_col: str = "response_id", label_col: str = "label",
                    keep: list[str] | None = None) -> tuple[DataFrame, dict[str, list[str]]]:
    """Complete rows as ``(id, features, label)``, repeats kept, with the fitted classes.

    Columns named in ``keep`` stay. The wide table is read once: what the features need
    is written before the classes are fitted on it.
    """
    needed = dict.fromkeys([id_col, *FEATURE_RATINGS, *MULTI_SELECT_QUESTIONS, label_col, *(keep or [])])
    complete = freeze(complete_rows(responses).select(*needed))
    classes = fit_option_classes(complete)
    rows = complete.select(F.col(id_col), feature_vector(classes).alias("features"),
                           F.col(label_col).alias("label"), *(keep or []))
    return rows, classes
