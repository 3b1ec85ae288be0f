"""Reports against a plain Python reading of the same tables."""

import datetime as dt
import functools
import json
import re
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from compare import rows_of
from conftest import sf_dir
from statuslake.queries import archive, lines
from test_lines import python_verdict

SIZES = ["sf0.01", "odd"]
DAY = dt.timedelta(1)


@functools.cache
def table(size, name):
    return pq.read_table(f"{sf_dir(size)}/{name}.parquet").to_pylist()


def post(status):
    return status["retweeted_status"] or status


def created(status):
    """``created_at`` in UTC, without a time zone."""
    try:
        return dt.datetime.strptime((status.get("created_at") or "")[4:], "%b %d %H:%M:%S %z %Y").astimezone(dt.timezone.utc).replace(tzinfo=None)
    except ValueError:
        return None


def utc(moment):
    return moment.astimezone(dt.timezone.utc).replace(tzinfo=None) if moment and moment.tzinfo else moment


@functools.cache
def accepted(size):
    """Accepted lines of the normal day files: the row and the object in it."""
    rows = [r for r in table(size, "status_lines") if "output_json_tweets_" in r["file_name"]]
    return [(r, json.loads(r["line"])) for r in rows if python_verdict(r["line"]) == "accepted"]


@functools.cache
def snapshots(size):
    """For each account and day, the profile of its newest status; and all days it was seen on."""
    newest, seen = {}, defaultdict(list)
    for s in table(size, "statuses"):
        for user in ([s["retweeted_status"]["user"]] if s["retweeted_status"] else []) + [s["user"]]:
            if user and user["id_str"] is not None:
                order = (created(s) or dt.datetime.min, *(-1 if user[c] is None else user[c] for c in ("followers_count", "favourites_count", "friends_count")))
                key = user["id_str"], s["collect_date"]
                seen[user["id_str"]].append(s["collect_date"])
                if key not in newest or order > newest[key][0]:
                    newest[key] = order, [user]
                elif order == newest[key][0]:
                    newest[key][1].append(user)
    return {k: users for k, (_, users) in newest.items()}, seen


def same(df, want):
    got, want = rows_of([tuple(r) for r in df.collect()]), rows_of(want)
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])
    assert got


def url_list(size):
    for s in table(size, "statuses"):
        urls = (post(s)["entities"] or {}).get("urls")
        yield s["id_str"], post(s)["id_str"], None if urls is None else [u and u["url"] for u in urls]


def created_at_parse(size):
    for s in table(size, "statuses"):
        at = created(s)
        yield s["id_str"], s["collect_date"], at, at and at.date(), at and (s["collect_date"] - at.date()).days


def actor_weekly_retention(size):
    week = lambda d: d - dt.timedelta(d.weekday())
    active = defaultdict(set)
    for s in table(size, "statuses"):
        if s["user"] and s["user"]["id_str"] is not None:
            active[s["user"]["id_str"]].add(week(s["collect_date"]))
    size_of = Counter(min(weeks) for weeks in active.values())
    for (first, offset), n in Counter((min(w), (x - min(w)).days // 7) for w in active.values() for x in w).items():
        yield first, offset, n, size_of[first]


def follower_growth(size):
    days = defaultdict(dict)
    for (i, day), users in snapshots(size)[0].items():
        if users[0]["followers_count"] is not None:
            days[i][day] = users[0]["followers_count"]
    for i, own in days.items():
        a, b = min(own), max(own)
        yield i, a, b, own[a], own[b], own[b] - own[a]


def verdicts(size):
    return [(r, "error" if "output_json_error_" in r["file_name"] else "tweets", python_verdict(r["line"])) for r in table(size, "status_lines")]


def rejects_by_reason(size):
    count = Counter((r["collect_date"], kind, v) for r, kind, v in verdicts(size) if v in ("malformed", "no_id"))
    return [(*k, n) for k, n in count.items()]


def file_inventory(size):
    files = defaultdict(list)
    for r, _, v in verdicts(size):
        files[r["file_name"]].append((r, v))
    for name, own in files.items():
        day, n = own[0][0]["collect_date"], Counter(v for _, v in own)
        landed = [utc(r["landed_at"]) for r, _ in own]
        yield name, day, len(own), n["blank"], n["accepted"], n["malformed"] + n["no_id"], min(landed), max(landed), sum(x.date() > day + DAY for x in landed)


def raw_key_inventory(size):
    known, count = set(table(size, "statuses")[0]) - {"collect_date"}, Counter()
    for r in table(size, "status_lines"):
        try:
            value = json.loads(r["line"])
        except ValueError:
            continue
        if isinstance(value, dict):
            count.update((r["collect_date"], k) for k in value)
    return [(day, k, n, k in known) for (day, k), n in count.items()]


def lines_users_table(size):
    for r, s in accepted(size):
        for role, user in (("author", (s.get("retweeted_status") or {}).get("user")), ("actor", s.get("user"))):
            if user:
                yield r["line_id"], role, *(user.get(c) for c in ("id_str", "screen_name", "followers_count", "profile_link_color", "profile_background_color")), "2025-11-01_00-00-00"


def lines_retweets_table(size):
    for r, s in accepted(size):
        own = [s.get(c) for c in ("lang", "favorited", "source", "favorite_count", "retweeted", "created_at", "retweet_count")]
        yield r["line_id"], s["id_str"], (s.get("user") or {}).get("id_str"), *own, "2025-11-01_00-00-00"


def refetch_changes(size):
    def last(rows):
        day = max(d for d, _ in rows)
        return day, max((n for d, n in rows if d == day and n is not None), default=None)

    old, new = defaultdict(list), defaultdict(list)
    for s in table(size, "statuses"):
        old[s["id_str"]].append((s["collect_date"], s["retweet_count"]))
    for r, s in accepted(size):
        new[s["id_str"]].append((r["collect_date"], s.get("retweet_count")))
    for i in old.keys() & new.keys():
        (a, x), (b, y) = last(old[i]), last(new[i])
        yield i, a, x, b, y, None if x is None or y is None else y - x


def hit_coverage(size):
    stored, searches = {int(s["id_str"]) for s in table(size, "statuses")}, defaultdict(list)
    for h in table(size, "search_hits"):
        searches[h["collect_date"], h["term"].lower(), utc(h["searched_at"])].append(h["id_str"])
    for key, ids in searches.items():
        found = sum(int(i) in stored for i in set(ids))
        yield *key, len(ids), len(set(ids)), found, len(set(ids)) - found, len(ids) - len(set(ids))


def hit_match_check(size):
    texts = defaultdict(set)
    for s in table(size, "statuses"):
        texts[int(s["id_str"])].add(post(s)["full_text"] or "")
    is_word = lambda c: c == "_" or c != "" and unicodedata.category(c)[0] in "LN"
    matches = lambda t, term: any(not is_word(t[m.start() - 1 : m.start()] if m.start() else "") and not is_word(t[m.end() : m.end() + 1]) for m in re.finditer(re.escape(term), t, re.I))
    for term, i in {(h["term"].lower(), h["id_str"]) for h in table(size, "search_hits")}:
        if int(i) in texts:
            yield term, i, any(matches(t, term) for t in texts[int(i)])


def archive_raw_lines(size):
    return [(r["collect_date"], r["line"]) for r in table(size, "status_lines") if r["line"].strip(" \t\n\r\f\v")]


def csv_to_lake(size):
    count = Counter()
    for s in table(size, "statuses"):
        users = ([s["retweeted_status"]["user"]] if s["retweeted_status"] else []) + [s["user"]]
        count.update({("posts", s["collect_date"]): 1, ("retweets", s["collect_date"]): 1, ("users", s["collect_date"]): sum(u is not None for u in users)})
    return [(*k, n, "2025_11_01-00_00_00") for k, n in count.items() if n]


def legacy_lake_snapshot(size):
    rows = table(size, "statuses")
    last, text = max(s["collect_date"] for s in rows), lambda v: None if v is None else str(v)
    for s in rows:
        if s["collect_date"] == last:
            own = [s["id_str"], (s["user"] or {}).get("id_str"), s["lang"], s["favorited"], s["source"], s["favorite_count"], s["retweeted"]]
            yield *map(text, own), "2025_11_01-00_00_00", text(s["retweet_count"]), "2025-11-01_00-00-00"


def stream_hashtag_windows(size):
    count = Counter()
    for _, s in accepted(size):
        if at := created(s):
            tags = [h["text"].lower() for h in (s.get("entities") or {}).get("hashtags") or [] if h and h.get("text") is not None]
            count.update((at.replace(minute=0, second=0), t) for t in tags)
    return [(*k, n) for k, n in count.items()]


def stream_users_upsert(size):
    rows = defaultdict(list)
    for r, s in accepted(size):
        if (s.get("user") or {}).get("id_str") is not None:
            rows[s["user"]["id_str"]].append((r["landed_at"], r["line_id"], s["user"]))
    for i, own in rows.items():
        _, line, user = max(own, key=lambda x: x[:2])
        yield i, line, len(own), *(user.get(c) for c in ("followers_count", "screen_name", "description"))


@pytest.mark.parametrize("size", SIZES)
def test_preview(spark, size):
    low = lambda v: (v is not None, v)
    rows = [(post(s)["id_str"], post(s)["favorite_count"], post(s)["full_text"]) for s in table(size, "statuses")]
    want = sorted((r for r in rows if r[0] is not None), key=lambda r: (int(r[0]), low(r[1]), low(r[2])))[:2]
    assert [tuple(r) for r in archive.preview_rows(spark, sf_dir(size)).collect()] == want


@pytest.mark.parametrize("size", SIZES)
def test_top_hashtags(spark, size):
    exact = Counter(h["text"].lower() for s in table(size, "statuses") for h in (s["entities"] or {}).get("hashtags") or [] if h and h["text"] is not None)
    got = {r.tag: r.mentions for r in archive.approx_top_hashtags(spark, sf_dir(size)).collect()}
    least = sorted(exact.values(), reverse=True)[:20][-1]
    assert len(got) == min(20, len(exact)) and all(abs(n - exact[t]) <= 0.02 * exact[t] for t, n in got.items())
    assert {t for t, n in exact.items() if n > 1.02 * least} <= set(got) and min(exact[t] for t in got) >= 0.98 * least


@pytest.mark.parametrize("size", SIZES)
def test_latest_users(spark, size):
    newest, seen = snapshots(size)
    got = archive.users_latest(spark, sf_dir(size)).collect()
    assert sorted(r.id for r in got) == sorted(seen)
    for r in got:
        assert (r.first_seen, r.last_seen, r.snapshots) == (min(seen[r.id]), max(seen[r.id]), len(seen[r.id]))
        # rows of one moment may be taken for one another
        assert (r.followers_count, r.screen_name, r.description) in [(u["followers_count"], u["screen_name"], u["description"]) for u in newest[r.id, r.last_seen]]


@pytest.mark.parametrize("size", SIZES)
def test_profile_history(spark, size):
    newest, seen = snapshots(size)
    fields = ("name", "screen_name", "description", "location")
    profile = {k: {tuple(u[f] for f in fields) for u in users} for k, users in newest.items()}
    versions = defaultdict(list)
    for r in archive.user_profile_history(spark, sf_dir(size)).collect():
        versions[r.id].append((r.version, r.valid_from, r.valid_to, tuple(r[f] for f in fields)))
    assert set(versions) == set(seen)
    for i, own in versions.items():
        days = sorted(set(seen[i]))
        if any(len(profile[i, d]) > 1 for d in days):
            continue  # which of several equal moments counts is open
        want = [d for k, d in enumerate(days) if not k or profile[i, d] != profile[i, days[k - 1]]]
        assert sorted(own) == [(k + 1, d, want[k + 1] if k + 1 < len(want) else None, *profile[i, d]) for k, d in enumerate(want)]
