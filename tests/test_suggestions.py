"""Channel suggestions against a comparison of every two people in plain Python."""

import random
from fractions import Fraction

from selftrace.plans.suggestions import LIKING, channel_suggestions


def expected(rows, n):
    has, seen, titles = {}, {}, {}
    for person, channel, kind, title in rows:
        if channel is None or person is None:
            continue
        seen.setdefault(person, set()).add(channel)
        has.setdefault(person, set())
        if kind in LIKING:
            has[person].add(channel)
        if title:
            titles.setdefault(channel, set()).add(title)
    found = {}
    for p in has:
        scores = {}
        for q in has:
            if p == q or not has[p] & has[q]:
                continue
            for channel in has[q] - seen[p]:
                scores[channel] = scores.get(channel, 0) + Fraction(len(has[p] & has[q]), len(has[p] | has[q]))
        best = sorted((-round(float(s), 9), c) for c, s in scores.items())[:n]
        for rank, (score, channel) in enumerate(best, 1):
            found[p, rank] = (channel, -score, sum(channel in own for own in has.values()))
    return found, titles


def test_suggestions_equal_a_comparison_of_all_people(spark):
    draw = random.Random(3)
    rows = [(p, "popular", "Liked", None) for p in range(40) if p % 4]
    for person in range(60):
        for _ in range(draw.choice([0, 1, 1, 2, 6, 12])):
            channel = draw.choice([None, *(f"c{i}" for i in range(15)), "C1", "é"])
            rows.append((person, channel, draw.choice(["Liked", "Saved", "Subscribed", "Disliked", "Voted", None]), draw.choice([None, f"title {channel}"])))
    rows += [(None, "popular", "Liked", None), *rows[:50]]
    timeline = spark.createDataFrame(rows, "person_id long, channel_id string, activity_type string, channel_title string")
    want, titles = expected(rows, 4)
    got = channel_suggestions(timeline, 4).collect()
    assert {(r.person_id, r["rank"]): (r.channel_id, r.score, r.people) for r in got} == want and len(got) == len(want) > 100
    assert all(r.channel_title in titles.get(r.channel_id, {None}) for r in got)


def test_without_activity_there_are_no_suggestions(spark):
    none = spark.createDataFrame([], "person_id long, channel_id string, activity_type string, channel_title string")
    assert channel_suggestions(none).count() == 0
