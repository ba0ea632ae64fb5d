"""Default parameter values. Jobs accept an argument to override each of them."""

# Minimum and maximum star rating.
RATING_SCALE = (0.5, 5.0)

SEED = 4753
GROUP_SIZE = 10
TOP_N = 10
N_FOLDS = 3

# Fraction of rows held out in production training and in tuning experiments, respectively.
TEST_SIZE = 0.2
TUNING_TEST_SIZE = 0.3

# A movie is relevant to a group if at least MIN_LIKES member ratings reach LIKE_THRESHOLD or,
# when the group is evaluated as a single user, if its mean rating reaches GROUP_LIKE_THRESHOLD.
LIKE_THRESHOLD = 3.0
MIN_LIKES = 2
GROUP_LIKE_THRESHOLD = 3.5

# Window in which a rating is attributed to a recommendation (seven days).
ATTRIBUTION_WINDOW_SECONDS = 604_800

# Decimal places to round scores to before ranking, when their last bits depend on summation order.
SCORE_DECIMALS = 9

# Hyperparameter grid for tuning the factor model.
TUNING_GRID = {
    "n_epochs": (20, 40, 60),
    "learning_rate": (0.001, 0.005, 0.01),
    "penalty": (0.02, 0.05, 0.1),
    "n_factors": (100, 200, 300),
}
