"""Title classification and presence-state predicates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Title ids of apps and of media players; every other id (and a missing one) is a game.
APP_TITLE_IDS = ("328178078", "1864271209", "750323071")
MEDIA_TITLE_IDS = ("1509068581", "1749265960", "1824269336", "1715639942",
                   "1826276761", "1943777318", "122001257", "327370029")

# Presence states that mean the player is not doing anything.
OFFLINE_STATES = ("Offline", "Away")

GAME, MEDIA, APP = "GAME", "MEDIA", "APP"

# Plausibility cap on sessions: more than eight whole hours is rejected,
# so anything under nine hours (32,400 s) passes.
MAX_SESSION_SECONDS = 32_400


def title_type(titleid: Column, app_ids=APP_TITLE_IDS, media_ids=MEDIA_TITLE_IDS) -> Column:
    """APP, MEDIA or GAME by exact string comparison; null and '' are GAME."""
    return (F.when(titleid.isin(*app_ids), F.lit(APP))
            .when(titleid.isin(*media_ids), F.lit(MEDIA))
            .otherwise(F.lit(GAME)))


def is_offline(state: Column, offline_states=OFFLINE_STATES) -> Column:
    """True only for the exact offline states; null and any other text are active."""
    return F.coalesce(state.isin(*offline_states), F.lit(False))


def activity(state: Column, titleid: Column, offline_states=OFFLINE_STATES) -> Column:
    """What a presence row says the player is doing: null when offline, else the title ('' if none)."""
    return F.when(is_offline(state, offline_states), F.lit(None).cast("string")) \
        .otherwise(F.coalesce(titleid, F.lit("")))


def is_incomplete(state: Column, titleid: Column) -> Column:
    """'Online' with no title: such rows are dropped after the stale test."""
    return state.eqNullSafe("Online") & titleid.isNull()
