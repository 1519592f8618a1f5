"""formsight: survey-response classification on Spark.

Reads exported survey answers (tables or raw CSV uploads), cleans and encodes
them into feature vectors, splits them in submission order, classifies them with
exact or approximate k-nearest neighbours, trains and tunes small dense
classifiers with gradients aggregated on executors, and scores and evaluates
whole tables. Every job is a DataFrame plan; only model-sized values (class
lists, weights, pivots, metrics) ever reach the Spark driver.
"""

__version__ = "0.1.0"
