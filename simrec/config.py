"""Constants of the recommender's data model.

These are the values the original job hard-coded; here they are module-level
defaults that every job also takes as a keyword argument.
"""

# Message-queue topics that carry play logs (Android, iPhone).
LOG_TOPICS = ("vv_android", "vv_iphone")

# Log types (the `ltype` request parameter) that describe a video play:
# Android play, iPhone play.  Compared case-sensitively.
PLAY_LTYPES = ("iphonevv", "mvv")

# Content types (`atype`) the recommender serves; compared as exact text.
RECOMMENDABLE_TYPES = ("1", "2", "3", "4")

# Neighbours kept per item in the serving table.
TOP_K = 3

# Marker served when a played item has no neighbour list.
MISS_MARKER = "-1"

# Local time of the logs and of the refresh schedule: UTC+08:00.
LOCAL_OFFSET_SECONDS = 8 * 3600

# Snapshot refresh window by local time of day, inclusive on both ends.
REFRESH_START = "08:00:00"
REFRESH_END = "10:10:00"

# Micro-batch interval of the serving stream.
BATCH_INTERVAL = "10 seconds"

# Gap that ends a device session.
SESSION_GAP_SECONDS = 30 * 60

MICROS = 1_000_000
DAY_MICROS = 86_400 * MICROS
