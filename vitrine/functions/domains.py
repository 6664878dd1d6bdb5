"""Value domains of the catalogue and of users' assessments.

These label lists are part of the data model: stored values and change
requests are checked against them exactly, in the order given here.
"""

# Account roles.
ROLES = ["admin", "user"]

# Overall review labels of games.
REVIEW_OVERALL = ["Negative", "Mixed", "Positive"]

# Detailed review labels of games, an ordinal scale from worst to best.
REVIEW_DETAILED = [
    "Very Negative",
    "Negative",
    "Mostly Negative",
    "Mixed",
    "Mostly Positive",
    "Positive",
    "Very Positive",
    "Overwhelmingly Positive",
]

# Assessment categories, one per catalogue.
CATEGORIES = ["Books", "Games", "Movies", "Songs"]

# Wishlist labels of an assessment.
WISHLIST = ["Black list", "Maybe someday", "Definitely someday", "ASAP"]

# Private rate labels of an assessment, from worst to best.
PRIV_RATE = ["Never again", "Tragedy", "Nope", "Not bad", "Nice", "Awesome", "Masterpiece"]

# Official rate scales per category: integer ranges for books and movies,
# the detailed review labels for games, and no scale for songs.
OFFICIAL_RATE_RANGES = {"Books": (1, 5), "Movies": (1, 10)}

# Category label of each catalogue table.
CATEGORY_OF_TABLE = {"books": "Books", "games": "Games", "movies": "Movies", "songs": "Songs"}

# Feed tokens that stand for a missing value when they fill a whole field.
NULL_TOKENS = ["NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None", "<NA>"]

# CSV readers also treat these whole-field tokens as missing.
CSV_NULL_TOKENS = NULL_TOKENS + ["#N/A", "#NA", "-NaN", "-nan"]

# Placeholder stored for a missing required text at ingest.
PLACEHOLDER = "---"

# Source labels stamped into created_by by the initial catalogue load.
SOURCE_LABELS = {
    "games": "www.kaggle.com - rahuldabholkar",
    "songs": "www.kaggle.com - joebeachcapital",
    "movies": "www.kaggle.com - ashpalsingh1525",
    "books": "www.kaggle.com - ishikajohari",
}
