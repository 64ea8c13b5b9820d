"""Names and constants shared by every module."""

# The eleven measurement columns of a typed lab row, in training (feature) order.
MEASUREMENTS = (
    "fixed_acidity",
    "volatile_acidity",
    "citric_acid",
    "residual_sugar",
    "chlorides",
    "free_sulfur_dioxide",
    "total_sulfur_dioxide",
    "density",
    "ph",
    "sulphates",
    "alcohol",
)

# The label column: the sensory quality grade.
LABEL = "quality"

# Grades a model may be trained on; anything else is an invalid label.
LABEL_MIN = 0
LABEL_MAX = 10

# Registered model keys, matched exactly (case and blanks count), and the default.
MODEL_KEYS = ("lgr", "rfc", "dst", "gbt")
DEFAULT_MODEL_KEY = "dst"

# Field values that stand for a missing measurement in delimited files (compared case-folded).
NULL_MARKERS = ("", "na", "n/a")

# Batch roles, after trimming and case-folding lab_batches.role.
TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
SCORE = "score"
HOLDOUT_ROLES = (VALIDATION, TEST)

# A measurement arriving more than this many days after it was taken is late.
LATE_AFTER_DAYS = 7

# Dimension tables (batches, specs, headers) are broadcast only up to this many rows and bytes.
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 128 << 20
