"""Minimum covariance determinant (MCD) estimation for any number of groups at once, in pure Spark SQL.

A group's MCD estimate is the mean and covariance of the fixed-size subset of its points with the smallest covariance
determinant. It is approximated with concentration steps (C-steps; Rousseeuw and Van Driessen, 1999): compute each
point's distance from the current estimate, then refit on the nearest points. Each step aggregates all points once into
narrow distance bins, and each group selects its bins by ascending distance. No group's points are sorted or collected.

Points have coordinate columns ``x0, x1, ...``. An estimate consists of the centre ``c<i>`` and the lower Cholesky
factor ``l<i>_<j>`` of the covariance.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import DataFrame

from panelcast.operators.joins import Lookup

_DISTANCE_BIN_SQL = "floor(8 * log2(distance + 0.01))"


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile using the Wilson-Hilferty approximation, which is accurate to about 1%."""
    variance = 2 / (9 * dof)
    return dof * NormalDist(1 - variance, variance**0.5).inv_cdf(probability) ** 3


def _chi_square_probability(value: float, dof: int) -> float:
    variance = 2 / (9 * dof)
    return NormalDist(1 - variance, variance**0.5).cdf((value / dof) ** (1 / 3))


def _aggregate_with_sql(
    df: DataFrame, keys: Sequence[str], aggregates: Sequence[str]
) -> DataFrame:
    query = f"SELECT {', '.join([*keys, *aggregates])} FROM {{rows}} GROUP BY {', '.join(keys)}"
    return df.sparkSession.sql(query, rows=df)


@dataclass(frozen=True)
class RobustCovariance:
    """Per-group MCD estimator and its parameters.

    ``least_spreads`` holds one standard deviation per coordinate, whose square is added to the covariance diagonal as
    in regularised MCD. Without it, a coordinate that is constant for most of a group would make the covariance
    singular and give any deviation an infinite distance. ``support`` is the fraction of a group's points used for the
    estimate. Each group is initialised at its stratum's medians and keeps ``prior_points`` pseudo-observations there,
    so that a very small group cannot define its own baseline.
    """

    least_spreads: Sequence[float]
    support: float = 0.75
    prior_points: float = 10.0
    tolerance: float = 0.02
    most_steps: int = 20

    def __post_init__(self):
        if not 0.5 <= self.support < 1 or min(self.least_spreads) <= 0:
            raise ValueError(
                "the support must be at least 0.5 and below 1, and every least spread above 0"
            )

    @property
    def _axes(self) -> range:
        return range(len(self.least_spreads))

    @property
    def _cells(self) -> list[tuple[int, int]]:
        return [(i, j) for i in self._axes for j in range(i + 1)]

    def _start(self, points: DataFrame) -> DataFrame:
        # Round to reduce cardinality, since an exact median stores one count per distinct value.
        medians = _aggregate_with_sql(
            points,
            ["stratum"],
            [f"median(rint(100 * x{i})) / 100 AS m{i}" for i in self._axes],
        )
        return (
            points.select("stratum", "peers")
            .distinct()
            .join(medians, "stratum")
            .selectExpr(
                "peers",
                "double('inf') AS log_det",
                *(f"m{i}" for i in self._axes),
                *(f"m{i} AS c{i}" for i in self._axes),
                *(
                    f"double({self.least_spreads[i] * (i == j)}) AS l{i}_{j}"
                    for i, j in self._cells
                ),
            )
        )

    def _concentrated(self, scored_points: DataFrame) -> DataFrame:
        """Run one C-step on points with distances. Return new estimates and ``gain``, the log determinant decrease."""
        products = {f"s{i}_{j}": f"x{i} * x{j}" for i, j in self._cells}
        moment_terms = {"n": "1", **{f"s{i}": f"x{i}" for i in self._axes}, **products}
        passthrough = [
            f"first({name}) AS {name}"
            for name in ("log_det", *(f"m{i}" for i in self._axes))
        ]
        bins = _aggregate_with_sql(
            scored_points.selectExpr("*", f"{_DISTANCE_BIN_SQL} AS shell"),
            ["peers", "shell"],
            [
                *passthrough,
                *(f"sum({term}) AS {name}" for name, term in moment_terms.items()),
            ],
        )
        support_size = (
            f"ceil(double({self.support}) * sum(n) OVER (PARTITION BY peers))"
        )
        preceding_count = "(sum(n) OVER (PARTITION BY peers ORDER BY shell) - n)"
        support_moments = _aggregate_with_sql(
            bins.selectExpr(
                "*",
                f"greatest(0, least(1, ({support_size} - {preceding_count}) / n)) AS taken",
            ),
            ["peers"],
            [
                *passthrough,
                *(f"sum(taken * {name}) AS {name}" for name in moment_terms),
            ],
        )

        # Consistency correction: the nearest points of a normal sample underestimate its covariance by a known factor.
        cutoff = chi_square_quantile(self.support, len(self._axes))
        consistency_factor = self.support / _chi_square_probability(
            cutoff, len(self._axes) + 2
        )
        weight = f"(n + {self.prior_points})"
        cholesky_exprs = []
        for i, j in self._cells:
            scatter = f"double({consistency_factor}) * (s{i}_{j} - s{i} * s{j} / n) / {weight}"
            residual = " - ".join(
                [scatter, *(f"l{i}_{k} * l{j}_{k}" for k in range(j))]
            )
            entry = (
                f"sqrt({residual} + double({self.least_spreads[i] ** 2}))"
                if i == j
                else f"({residual}) / l{j}_{j}"
            )
            cholesky_exprs.append(f"{entry} AS l{i}_{j}")
        return support_moments.withColumnRenamed("log_det", "earlier").selectExpr(
            "peers",
            *(f"m{i}" for i in self._axes),
            *(
                f"(s{i} + {self.prior_points} * m{i}) / {weight} AS c{i}"
                for i in self._axes
            ),
            *cholesky_exprs,
            f"2 * ({' + '.join(f'ln(l{i}_{i})' for i in self._axes)}) AS log_det",
            "earlier - log_det AS gain",
        )

    def with_distance(
        self, points: DataFrame, estimates: Lookup, id_columns: Sequence[str]
    ) -> DataFrame:
        """Add each point's group estimate and squared Mahalanobis ``distance``, computed by forward substitution."""
        whitened = [
            f"({' - '.join([f'x{i}', f'c{i}', *(f'l{i}_{k} * z{k}' for k in range(i))])}) / l{i}_{i} AS z{i}"
            for i in self._axes
        ]
        distance = " + ".join(f"z{i} * z{i}" for i in self._axes)
        return estimates.attach(points, ["peers"], id_columns).selectExpr(
            "*", *whitened, f"{distance} AS distance"
        )

    def fit(self, points: DataFrame, id_columns: Sequence[str]) -> Lookup:
        """Fit one estimate per value of ``peers``, a string key for a point's group within its ``stratum``.

        Iterates until no group's log determinant decreases by more than ``tolerance``, up to ``most_steps`` times.
        """
        estimates = Lookup.of(self._start(points))
        for _ in range(self.most_steps):
            estimates = Lookup.of(
                self._concentrated(self.with_distance(points, estimates, id_columns))
            )
            if estimates.table.where(f"gain > {self.tolerance}").isEmpty():
                break
        return estimates
