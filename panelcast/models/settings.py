"""Hyperparameters for the boosted trees, and candidate generation for random search."""

import json
import logging
import math
from dataclasses import asdict, dataclass, fields, replace
from random import Random

logger = logging.getLogger(__name__)

DEFAULT_SEED = 999
DEFAULT_TRIALS = 80

# Maps LightGBM parameter names to Settings fields.
_LIGHTGBM_NAMES = {
    "n_estimators": "trees",
    "learning_rate": "learning_rate",
    "num_leaves": "max_leaves",
    "min_child_samples": "min_leaf_rows",
    "feature_fraction": "column_share",
    "bagging_fraction": "row_share",
    "random_state": "seed",
}


@dataclass(frozen=True)
class Settings:
    """Training settings. The defaults configure the full-size model.

    A non-zero ``validation_share`` enables early stopping: that fraction of the training students is held out, and
    boosting stops at the first tree that does not reduce their error. ``rows_per_task`` is the training partition size.
    """

    trees: int = 1416
    learning_rate: float = 0.0319
    max_leaves: int = 15
    min_leaf_rows: int = 9
    column_share: float = 0.6
    row_share: float = 0.974
    seed: int = DEFAULT_SEED
    validation_share: float = 0.0
    rows_per_task: int = 20_000

    def __post_init__(self) -> None:
        if min(self.trees, self.min_leaf_rows) < 1 or self.max_leaves < 2:
            raise ValueError(
                "a model needs at least one tree, two leaves and one row per leaf"
            )
        if not all(
            0 < value <= 1
            for value in (self.learning_rate, self.column_share, self.row_share)
        ):
            raise ValueError(
                "learning_rate, column_share and row_share must be above 0 and at most 1"
            )
        if not 0 <= self.validation_share < 1 or self.rows_per_task < 1:
            raise ValueError(
                "validation_share must be at least 0 and below 1, and rows_per_task at least 1"
            )

    @classmethod
    def from_json(cls, text: str) -> "Settings":
        """Parse a JSON object of settings, or one with LightGBM ``params``. Omitted settings use their defaults."""
        config = json.loads(text)
        if "params" in config:
            params = config["params"]
            config = {
                name: params[lgbm_name]
                for lgbm_name, name in _LIGHTGBM_NAMES.items()
                if lgbm_name in params
            }
            if ignored := sorted(params.keys() - _LIGHTGBM_NAMES.keys()):
                logger.warning(
                    "These parameters have no counterpart and are ignored: %s",
                    ", ".join(ignored),
                )
        if unknown := sorted(config.keys() - {field.name for field in fields(cls)}):
            raise ValueError(f"there are no settings named {', '.join(unknown)}")
        return cls(**config)

    def to_json(self) -> str:
        """Serialise the settings to JSON that ``from_json`` can parse."""
        return json.dumps(asdict(self), indent=2)

    def mllib_params(self) -> dict:
        """Convert the settings to MLlib parameters.

        MLlib grows trees level-wise, so the leaf count is converted to the nearest depth. It fits each tree to twice
        the residual, so the step size is halved to match the configured learning rate.
        """
        return {
            "maxIter": self.trees,
            "stepSize": self.learning_rate / 2,
            "maxDepth": round(math.log2(self.max_leaves)),
            "minInstancesPerNode": self.min_leaf_rows,
            "featureSubsetStrategy": str(float(self.column_share)),
            "subsamplingRate": float(self.row_share),
            "seed": self.seed,
        }


# Fewer trees at a higher learning rate, for results in seconds: each level of each tree costs one distributed pass.
QUICK_SETTINGS = Settings(trees=12, learning_rate=0.3)
QUICK_TRIALS = 3


def candidate_settings(base: Settings, num_trials: int) -> list[Settings]:
    """Return ``base`` followed by distinct random variations of it, seeded by ``base.seed``."""
    if num_trials < 1:
        raise ValueError("a search needs at least one trial")
    rng = Random(base.seed)
    candidates = [base]
    while len(candidates) < num_trials:
        candidate = replace(
            base,
            trees=math.ceil(base.trees * rng.uniform(0.5, 1.25)),
            learning_rate=min(
                float(f"{base.learning_rate * 2 ** rng.uniform(-1, 1):.3g}"), 1.0
            ),
            max_leaves=rng.choice((4, 8, 16, 32)),
            min_leaf_rows=rng.randint(5, 100),
            column_share=round(rng.uniform(0.4, 1.0), 3),
            row_share=round(rng.uniform(0.6, 1.0), 3),
        )
        if candidate not in candidates:
            candidates.append(candidate)
    return candidates
