"""Column expressions: cleaning, parsing, encoding, activations and schedules.

Everything here builds native Spark expressions, so it runs inside whole-stage
code generation (or Spark's array functions) with no Python on the executors.
"""
