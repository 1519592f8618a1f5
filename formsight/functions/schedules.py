"""Learning-rate schedules as column expressions over tuning-grid settings.

Each schedule maps (epoch s, total epochs T) to a rate. Training takes its rates
from these same expressions, so a reported rate is the rate applied.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SCHEDULES = ["constant", "step", "exponential", "cosine", "polynomial", "warmup_cosine"]

# Defaults of the schedule settings when a grid row leaves them null.
DEFAULT_STEP_FACTOR = 0.5
DEFAULT_STEPS_DROP = 1000
DEFAULT_EXP_FACTOR = 0.95
DEFAULT_END_LR = 0.0
DEFAULT_POWER = 2.0
DEFAULT_WARMUP_STEPS = 500


def _cosine(eta0: Column, end: Column, progress: Column) -> Column:
    return end + (eta0 - end) * (F.lit(1.0) + F.cos(F.lit(math.pi) * progress)) / 2


def learning_rate(s: Column, total: Column, schedule: Column, eta0: Column,
                  decay_factor: Column, steps_drop: Column, end_lr: Column,
                  power: Column, warmup_steps: Column) -> Column:
    """Rate at epoch ``s`` of ``total`` epochs for any schedule name."""
    s = s.cast("double")
    t = total.cast("double")
    end = F.coalesce(end_lr, F.lit(DEFAULT_END_LR))
    w = F.coalesce(warmup_steps, F.lit(DEFAULT_WARMUP_STEPS)).cast("double")
    step = eta0 * F.pow(F.coalesce(decay_factor, F.lit(DEFAULT_STEP_FACTOR)),
                        F.floor(s / F.coalesce(steps_drop, F.lit(DEFAULT_STEPS_DROP))))
    exponential = eta0 * F.pow(F.coalesce(decay_factor, F.lit(DEFAULT_EXP_FACTOR)), s)
    polynomial = ((eta0 - end) * F.pow(F.lit(1.0) - s / t, F.coalesce(power, F.lit(DEFAULT_POWER)))
                  + end)
    warmup = F.when(s < w, eta0 * (s + 1) / w).otherwise(_cosine(eta0, end, (s - w) / (t - w)))
    return (F.when(schedule == "constant", eta0)
            .when(schedule == "step", step)
            .when(schedule == "exponential", exponential)
            .when(schedule == "cosine", _cosine(eta0, end, s / t))
            .when(schedule == "polynomial", polynomial)
            .when(schedule == "warmup_cosine", warmup))
