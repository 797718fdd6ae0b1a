"""Messages that the streaming jobs publish, decoded and compared with the batch jobs."""

import json
from collections import Counter

from gamepulse.plans import jobs, streams
from gamepulse.sources import wire


def found(rows, decode=json.loads):
    return Counter((r.message_key, str(decode(bytes(r.value) if isinstance(r.value, bytearray) else r.value))) for r in rows)


def test_published_messages_are_the_batch_datasets(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    topics = {}
    for r in streams.publish_all_topics(spark, base).collect():
        topics.setdefault(r.topic, []).append(r)
    split = jobs.split_presence_job(spark, base)
    expected = {"enriched": wire.encode_enriched(jobs.enrich_presence_job(spark, base)),
                "sessions": wire.encode_sessions(jobs.play_sessions_job(spark, base)),
                "weekly_scores": wire.encode_weekly_scores(jobs.weekly_gamerscore_job(spark, base)),
                "longest_sessions": wire.encode_longest(jobs.longest_session_job(spark, base))}
    expected |= {f"{kind.lower()}_presence": wire.encode_enriched(split.where(split.title_type == kind)) for kind in ("GAME", "MEDIA", "APP")}
    assert set(topics) == set(expected) | {"game_counts", "known_achievements"}
    for topic, messages in expected.items():
        assert found(topics[topic]) == found(messages.collect()), topic
    counts = {r.message_key: int.from_bytes(r.value, "big") for r in topics["game_counts"]}
    assert counts == {r.key: r.games_played for r in jobs.games_played_job(spark, base).collect()}
    known = jobs.known_achievements_job(spark, base).collect()
    assert Counter(json.loads(r.value)["gamertag"] for r in topics["known_achievements"]) == Counter(r.gamertag for r in known)
