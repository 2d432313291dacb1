"""How much single factors change the odds of being killed, with the others held equal."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions import expressions as X
from crashlens.plans.summaries import unit_profile
from crashlens.sources.tables import UNIT_KEY

c = F.col

FACTORS = ("alcohol", "car", "female", "licensed", "speeding")


def fit_log_odds(factors: np.ndarray, people: np.ndarray, killed: np.ndarray) -> np.ndarray:
    """The constant and coefficients of the log-odds that fit best.

    Row g stands for people[g] observations with the same factors (0 or 1), of whom
    killed[g] were killed. Minimises the logistic loss plus half the squared
    coefficients, by Newton steps that are halved while they lead upwards.
    """
    x = np.column_stack((np.ones(len(factors)), factors))
    penalty = np.diag([0.0, *[1.0] * factors.shape[1]])

    def loss(w: np.ndarray) -> float:
        return float(people @ np.logaddexp(0, x @ w) - killed @ (x @ w) + w @ penalty @ w / 2)

    weights = np.zeros(x.shape[1])
    weights[0] = math.log(killed.sum() / (people.sum() - killed.sum()))
    for _ in range(100):
        chance = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (people * chance - killed) + penalty @ weights
        step = np.linalg.solve((x.T * (people * chance * (1 - chance))) @ x + penalty, slope)
        while loss(weights - step) > loss(weights) + 1e-9 and np.abs(step).max() > 1e-12:
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-12:
            break
    return weights


def fatality_odds(units: DataFrame, persons: DataFrame, restrictions: DataFrame, charges: DataFrame) -> DataFrame:
    """For each factor the people with it, those killed among them, and what it multiplies the odds of being killed by.

    Observations are persons rows, copies kept, with a known injury severity. Spark
    counts them by combination of factors; the model is fitted on these 32 counts.
    odds_ratio is NULL if nobody or everybody was killed.
    """
    seen = persons.where(X.known("prsn_injry_sev_id") & (c("prsn_injry_sev_id") != "UNKNOWN"))
    is_true = lambda test: F.coalesce(test, F.lit(False))
    # People of one unit are counted before they are joined with it, so a unit with very many rows is a few.
    seen = seen.groupBy(*UNIT_KEY, is_true(c("prsn_gndr_id") == "FEMALE").alias("female"), is_true(c("prsn_alc_rslt_id") == "Positive").alias("alcohol")).agg(
        F.count(F.lit(1)).alias("people"), F.count_if(c("prsn_injry_sev_id") == "KILLED").alias("killed")
    )
    profile = unit_profile(units, persons, restrictions, charges).select(*UNIT_KEY, c("is_car").alias("car"), "licensed", "speeding")
    joined = seen.join(profile, list(UNIT_KEY), "left").na.fill(False, ["car", "licensed", "speeding"])
    groups = joined.groupBy(*FACTORS).agg(F.sum("people").alias("people"), F.sum("killed").alias("killed")).collect()
    factors = np.array([[g[f] for f in FACTORS] for g in groups], float).reshape(-1, len(FACTORS))
    people, killed = (np.array([g[k] for g in groups], float) for k in ("people", "killed"))
    ratios = [None] * len(FACTORS)
    if 0 < killed.sum() < people.sum():
        ratios = np.exp(fit_log_odds(factors, people, killed)[1:]).tolist()
    rows = [(f, int(people @ factors[:, i]), int(killed @ factors[:, i]), ratios[i]) for i, f in enumerate(FACTORS)]
    return persons.sparkSession.createDataFrame(rows, "factor STRING, person_count BIGINT, killed_count BIGINT, odds_ratio DOUBLE")
