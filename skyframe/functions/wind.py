"""The project's wind-strength scale.

A speed in km/h is converted to m/s by a double-precision division by 3.6, and
the label is that of the first inclusive upper bound (in m/s) the result does
not exceed. Dividing first matters: 11.88 km/h lands just above 3.3 m/s and is
therefore "Light Breeze", not "Light Air". The labels are the project's own and
sit one step below the published Beaufort names; there is no hurricane class.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wind classes: inclusive upper bound of the speed in m/s, and its label.
WIND_SCALE = [
    (1.5, "Calm"),
    (3.3, "Light Air"),
    (5.4, "Light Breeze"),
    (7.9, "Gentle Breeze"),
    (10.7, "Moderate Breeze"),
    (13.8, "Fresh Breeze"),
    (17.1, "Strong Breeze"),
    (20.7, "Near Gale"),
    (24.4, "Gale"),
    (28.4, "Strong Gale"),
    (32.6, "Storm"),
]
# Label for speeds above the last bound.
WIND_TOP_LABEL = "Violent Storm"

WIND_LABELS = [label for _, label in WIND_SCALE] + [WIND_TOP_LABEL]


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucketize(value, bounds, labels, top_label) -> Column:
    """Label of the first inclusive upper bound that holds, else ``top_label``.

    Unlike ``pyspark.ml.feature.Bucketizer`` (left-closed bins) the bins are
    closed on the right. A NULL value falls through to ``top_label``.
    """
    value = _as_col(value)
    expr = None
    for bound, label in zip(bounds, labels):
        cond = value <= F.lit(float(bound))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(top_label))


def kmh_to_ms(speed_kmh) -> Column:
    return _as_col(speed_kmh) / F.lit(3.6)


def fill_missing(value, fill: float = 0.0) -> Column:
    """NULL or NaN replaced by ``fill``."""
    value = _as_col(value)
    return F.coalesce(F.nanvl(value, F.lit(fill)), F.lit(fill))


def wind_strength(speed_kmh) -> Column:
    """Wind class of a speed in km/h; a missing speed counts as calm."""
    ms = kmh_to_ms(fill_missing(speed_kmh))
    return bucketize(ms, [b for b, _ in WIND_SCALE], [label for _, label in WIND_SCALE], WIND_TOP_LABEL)
