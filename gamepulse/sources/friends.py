"""The friend list: fetched pages flattened to one row per listed person, and the latest profile per user."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.sources.decode import with_json_object

# Person fields read from each page, by output column; everything else on a page is ignored.
PERSON_FIELDS = {"userid": "xuid", "display_name": "displayName", "real_name": "realName",
                 "profile_pic_url": "displayPicRaw", "gamertag": "gamertag"}

FRIEND_COLUMNS = ["page_id", "position", "fetched_at", "userid", "display_name", "real_name",
                  "profile_pic_url", "gamertag"]
PROFILE_COLUMNS = ["userid", "display_name", "gamertag", "real_name", "profile_pic_url"]


def load_friend_list(pages: DataFrame) -> DataFrame:
    """One row per element of each page's ``people`` array, keeping page and 0-based position.

    Null or unparseable bodies, bodies without a people array and null elements
    give no rows; a person listed twice on a page stays twice.  An element that is no
    object gives a row without person fields and leaves the others as they are.
    """
    people = F.expr("try_variant_get(_v, '$.people', 'array<variant>')")
    return (with_json_object(pages.select("page_id", "fetched_at", "body"), "body")
            .select("page_id", "fetched_at", F.posexplode(people).alias("position", "_p"))
            .where("_p is not null and not is_variant_null(_p)")
            .select("page_id", F.col("position").cast("int").alias("position"), "fetched_at",
                    *[F.expr(f"try_variant_get(_p, '$.{field}', 'string')").alias(name)
                      for name, field in PERSON_FIELDS.items()]))


def latest_user_profiles(friends: DataFrame) -> DataFrame:
    """One profile per user id: the entry listed last by (fetched_at, page_id, position), taken whole.

    A partial aggregate (max_by) per user, so no user's listings are ever gathered in one place.
    """
    last = F.max_by(F.struct(*[F.col(c) for c in PROFILE_COLUMNS[1:]]),
                    F.struct("fetched_at", "page_id", "position"))
    return (friends.where(F.col("userid").isNotNull())
            .groupBy("userid").agg(last.alias("_p"))
            .select("userid", *[F.col(f"_p.{c}").alias(c) for c in PROFILE_COLUMNS[1:]]))


def last_of_each_fetch(friends: DataFrame) -> DataFrame:
    """The last listing of each user in each fetch, by (page_id, position)."""
    rest = [c for c in FRIEND_COLUMNS if c not in ("userid", "fetched_at")]
    last = F.max_by(F.struct(*rest), F.struct("page_id", "position"))
    return (friends.where(F.col("userid").isNotNull()).groupBy("userid", "fetched_at").agg(last.alias("_l"))
            .select(*[F.col(c) if c not in rest else F.col(f"_l.{c}").alias(c) for c in FRIEND_COLUMNS]))


def changed_profiles(listed: DataFrame) -> DataFrame:
    """Rows of ``last_of_each_fetch`` whose profile is not that of the user's fetch before."""
    profile = F.struct(*PROFILE_COLUMNS[1:])
    before = F.lag(profile).over(Window.partitionBy("userid").orderBy("fetched_at"))
    return listed.withColumn("_before", before).where(~profile.eqNullSafe(F.col("_before"))).drop("_before")


def with_periods(versions: DataFrame) -> DataFrame:
    """Profile versions with the time from which (``valid_from``) and up to which (``valid_to``) each was current."""
    after = F.lead("fetched_at").over(Window.partitionBy("userid").orderBy("fetched_at"))
    return versions.select("userid", F.col("fetched_at").alias("valid_from"), after.alias("valid_to"), *PROFILE_COLUMNS[1:])


def listed_gamertags(friends: DataFrame) -> DataFrame:
    """Every distinct non-null gamertag listed on any page, from any fetch."""
    return friends.where(F.col("gamertag").isNotNull()).select("gamertag").distinct()
