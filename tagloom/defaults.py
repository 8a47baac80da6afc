"""Default parameters of the recommender.

These are the settings of the original batch job; every job takes them as
keyword arguments so they can be changed per run.
"""

# Rating given to the searched hashtag by the synthetic seed user.
SEED_RATING = 3.0
# Share of ratings used for training; the rest is held out.
TRAIN_PERCENT = 80
# Seed of the hash that splits ratings and of the factor-model fit.
SPLIT_SEED = 42
MODEL_SEED = 42
# Explicit-feedback matrix factorisation settings.
RANK = 8
MAX_ITER = 10
REG_PARAM = 0.01
# User and item blocks of a fit: at least this many, and one for so many ratings.
ALS_BLOCKS = 8
RATINGS_PER_ALS_BLOCK = 4_000_000
# Number of related tags returned per seed.
TOP_K = 20
# Smallest post count (inclusive) for a tag to count as popular.
MIN_POST_COUNT = 50
# Seconds after which a rating counts as late.
LATE_AFTER_SECONDS = 86_400
# JSON path of the post count inside a media document.
POST_COUNT_PATH = "$.data.hashtag.edgeHashtagToMedia.count"
