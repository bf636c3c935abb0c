"""Configuration shared by training, evaluation and promotion."""

from __future__ import annotations

from dataclasses import dataclass

N_FOLDS = 5


@dataclass(frozen=True)
class Settings:
    """The random seed, holdout fraction and minimum F1 score for a model.

    Subsampling is done per partition, so ``rows_per_partition`` affects the trained model just as the seed
    does. It alone determines how the training data is partitioned, regardless of cluster size.
    """

    seed: int = 42
    holdout_share: float = 0.25
    min_f1: float = 0.72
    rows_per_partition: int = 50_000

    def __post_init__(self) -> None:
        if not 0.05 <= self.holdout_share <= 0.5:
            raise ValueError(
                f"holdout_share must lie in 0.05..0.5, got {self.holdout_share}"
            )
        if not 0 <= self.min_f1 <= 1:
            raise ValueError(f"min_f1 must lie in 0..1, got {self.min_f1}")
        if self.rows_per_partition < 1:
            raise ValueError(
                f"rows_per_partition must be positive, got {self.rows_per_partition}"
            )


DEFAULTS = Settings()
