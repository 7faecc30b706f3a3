"""Logistic regressions, one per group, by Newton's method.

Every step sums the gradient and the information matrix of all groups in one aggregation; the driver only
solves a small linear system for each group.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_STEPS = 60
#: A maximum is reached when no coefficient (of standardized features) moves by more.
CLOSE = 1e-9
#: With less information for each row in some direction, there is no finite or no unique maximum.
LEAST_INFORMATION = 1e-9


def logistic_fits(df: DataFrame, key: str, label: str, features: Sequence[str]) -> dict[str, tuple[np.ndarray, np.ndarray] | None]:
    """Maximum likelihood coefficients of the features and their standard errors for each value of key.

    label is 0 or 1.  The value is None where no unique finite maximum exists: a constant feature, one label only, or
    labels that the features separate.  Groups must be few, since each has a row on the driver.
    """
    spark = df.sparkSession
    spread = df.groupBy(key).agg(F.count("*").alias("n"), *[f(c).alias(f"{name}_{c}") for c in features for name, f in (("mean", F.mean), ("sd", F.stddev_pop))])
    groups = {r[key]: r for r in spread.collect()}
    fits: dict[str, tuple[np.ndarray, np.ndarray] | None] = dict.fromkeys(groups)
    width = len(features) + 1
    open_ = {k: np.zeros(width) for k, r in groups.items() if all(r[f"sd_{c}"] > 0 for c in features)}
    for _ in range(MAX_STEPS):
        if not open_:
            break
        rows = [(k, b.tolist(), [float(groups[k][f"mean_{c}"]) for c in features], [float(groups[k][f"sd_{c}"]) for c in features]) for k, b in open_.items()]
        current = spark.createDataFrame(rows, f"{key} {df.schema[key].dataType.simpleString()}, b array<double>, mean array<double>, sd array<double>")
        x = [F.lit(1.0), *[(F.col(c) - F.col("mean")[i]) / F.col("sd")[i] for i, c in enumerate(features)]]
        joined = df.join(F.broadcast(current), key).select(key, label, "b", *[c.alias(f"x{i}") for i, c in enumerate(x)])
        x = [F.col(f"x{i}") for i in range(width)]
        p = 1 / (1 + F.exp(-sum(F.col("b")[i] * x[i] for i in range(width))))
        joined = joined.withColumn("p", p)
        weight = F.col("p") * (1 - F.col("p"))
        sums = [F.sum((F.col(label) - F.col("p")) * c) for c in x] + [F.sum(weight * x[i] * x[j]) for i in range(width) for j in range(width)]
        for row in joined.groupBy(key).agg(*sums).collect():
            k, gradient, information = row[0], np.array(row[1 : width + 1]), np.array(row[width + 1 :]).reshape(width, width)
            if not np.linalg.eigvalsh(information)[0] > LEAST_INFORMATION * groups[k]["n"]:
                del open_[k]
                continue
            step = np.linalg.solve(information, gradient)
            open_[k] = open_[k] + step / max(1.0, np.abs(step).max() / 3)
            if np.abs(step).max() < CLOSE:
                sd = np.array([groups[k][f"sd_{c}"] for c in features])
                fits[k] = open_.pop(k)[1:] / sd, np.sqrt(np.diag(np.linalg.inv(information))[1:]) / sd
    return fits
