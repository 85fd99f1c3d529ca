"""The usual rent of a home of given size, rooms, bathrooms and neighborhood.

One least-squares fit explains the logarithm of the rent, with a constant for each
neighborhood. Subtracting each neighborhood's means from all its rows removes these
constants without a column for each. What is left depends on three coefficients, whose
equations are sums over all rows: Spark adds them up, and only they reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentgrid.operators.joins import join_small

TRAITS = {"log_size": "ln(size)", "n_rooms": "double(rooms)", "n_bathrooms": "double(bathrooms)"}
# A trait whose values differ by less than this share of their size counts as constant, and one that
# the others predict up to it as their sum: rounding alone would give them a coefficient.
ROUNDING = 1e-10


def comparable_listings(formatted: DataFrame) -> DataFrame:
    """(propertyCode, neighborhood_id, price, size, rooms, bathrooms) of the listings that have a positive
    finite rent and size, rooms and bathrooms."""
    def usable(c: str) -> Column:
        return (F.col(c) > 0) & (F.col(c) < float("inf"))

    return (formatted.where(usable("price") & usable("size") & F.col("rooms").isNotNull() & F.col("bathrooms").isNotNull())
            .select("propertyCode", "neighborhood_id", "price", "size", "rooms", "bathrooms"))


def _coefficients(deviations: DataFrame) -> np.ndarray:
    """Effect of each trait on the logarithm of the rent, from deviations of both from their means."""
    names = [*TRAITS, "log_price"]
    products = [F.sum(F.col(a) * F.col(b)) for k, a in enumerate(names) for b in names[k:]]
    sums = deviations.agg(*products, *[F.sum(F.pow(f"mean_{c}", F.lit(2))) for c in TRAITS]).first()
    if sums[0] is None:
        return np.zeros(len(TRAITS))
    matrix = np.zeros((len(names), len(names)))
    matrix[np.triu_indices(len(names))] = sums[:len(products)]
    matrix = np.triu(matrix) + np.triu(matrix, 1).T
    equations, target = matrix[:-1, :-1], matrix[:-1, -1]
    spread, level = np.diag(equations), np.array(sums[len(products):])
    scale = np.where(spread > ROUNDING ** 2 * level, 1 / np.sqrt(np.where(spread > 0, spread, 1)), 0)
    return scale * np.linalg.lstsq(equations * np.outer(scale, scale), target * scale, rcond=ROUNDING)[0]


def usual_rents(listings: DataFrame) -> DataFrame:
    """``listings`` as :func:`comparable_listings` gives them with ``usual_price`` and
    ``price_ratio``, the rent divided by it: above 1, a home is dearer than usual.

    Reads ``listings`` three times, so pass a stored or checkpointed table. Traits that are the same
    for all, or follow from others, leave the fitted rents as they are."""
    values = {c: F.expr(v) for c, v in (TRAITS | {"log_price": "ln(price)"}).items()}
    means = listings.groupBy(F.col("neighborhood_id").alias("__id")).agg(*[F.avg(v).alias(f"mean_{c}") for c, v in values.items()])
    joined = join_small(listings, means, "neighborhood_id", "__id", "inner")
    deviations = joined.withColumns({c: v - F.col(f"mean_{c}") for c, v in values.items()})
    effects = _coefficients(deviations)
    usual = F.col("mean_log_price")
    for name, effect in zip(TRAITS, effects.tolist(), strict=True):
        usual = usual + F.lit(effect) * F.col(name)
    return deviations.withColumn("usual_price", F.exp(usual)).withColumn(
        "price_ratio", F.col("price") / F.col("usual_price")).select(*listings.columns, "usual_price", "price_ratio")
