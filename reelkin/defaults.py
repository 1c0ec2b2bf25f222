"""Default settings shared across the library."""

# The rating scale, in stars.
MIN_RATING = 0.5
MAX_RATING = 5.0

# Minimum number of ratings (for splits) or distinct movies (for movie sets) required to model a user.
MIN_ACTIVITY = 5

# Lengths of recommendation lists and rankings.
DEFAULT_TOP_K = 100
SMALL_TOP_K = 10

# User similarity search: MinHash signature length, Jaccard threshold and number of pairs to report.
NUM_HASHES = 64
SIMILARITY_THRESHOLD = 0.5
TOP_PAIRS = 100

SEED = 42

DAY_SECONDS = 86_400
WEEK_SECONDS = 7 * DAY_SECONDS
