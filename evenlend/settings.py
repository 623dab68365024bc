"""Defaults shared by all jobs. Operators take each of them as a parameter."""

from fractions import Fraction

SEED = 42

# A score at or above this predicts default; anything lower is approved.
DECISION_THRESHOLD = 0.5

# Label of the favorable outcome: 0 means "repaid".
FAVORABLE_LABEL = 0

# The four-fifths rule: the lowest acceptable ratio between two groups' approval rates.
PARITY_FLOOR = Fraction(4, 5)

# Maximum drop in ROC-AUC for a mitigation to count as successful.
MAX_AUC_COST = 0.05

# A mitigation is consistent across models if the range of their parity ratio gains is below this value.
MAX_GAIN_SPREAD = 0.15

# Maximum difference between two groups' mean log-odds when training under a parity constraint.
MAX_LOG_ODDS_GAP = 0.05

# Groups smaller than this are reported but excluded from estimates and statistical tests.
MIN_GROUP_SIZE = 30

SIGNIFICANCE_LEVEL = 0.05

TEST_SHARE = Fraction(1, 5)
