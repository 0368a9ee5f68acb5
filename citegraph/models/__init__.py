"""Models for scoring and imputation. Each supervised model reports holdout metrics alongside simple baselines."""
