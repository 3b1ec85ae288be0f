"""Tables that merges keep current: repeats change nothing, and a run goes on where the last one ended."""

import datetime as dt

from pyspark.sql import functions as F

from compare import rows_of, spark_rows
from conftest import sf_dir
from statuslake.operators import dimensions
from statuslake.plans.dimensions import merge_posts_table, merge_users_by_day
from statuslake.queries import archive, lines


def python_users(snapshots):
    """Merges the days one by one in plain Python."""
    columns = [c for c in snapshots.columns if c not in ("collect_date", "status_ts")]
    days = {}
    for r in snapshots.collect():
        order = (r.status_ts is not None, r.status_ts, *((v is not None, v or 0) for v in (r.followers_count, r.favourites_count, r.friends_count)))
        best = days.setdefault(r.collect_date, {})
        if r.id not in best or order > best[r.id][0]:
            best[r.id] = (order, [r[c] for c in columns])
    table = {}
    for day in sorted(days):
        for user, (_, row) in days[day].items():
            if user not in table:
                table[user] = [day, day, 0, row]
            elif table[user][3] != row:
                table[user][1:] = [day, table[user][2] + 1, row]
    return {user: (first, last, updates, row[columns.index("followers_count")]) for user, (first, last, updates, row) in table.items()}


def test_users_merge_by_day_and_resume(spark, tmp_dir):
    all_days = archive.statuses(spark, sf_dir("sf0.001")).where("user.id_str is not null")
    early = all_days.where(F.col("collect_date") < dt.date(2025, 9, 6))
    week = all_days.where(F.col("collect_date") < dt.date(2025, 9, 9))
    merge_users_by_day(spark, dimensions.user_snapshots(early), f"{tmp_dir}/users")
    resumed = merge_users_by_day(spark, dimensions.user_snapshots(week), f"{tmp_dir}/users")
    got = {r.id: (r.inserted_on, r.updated_on, r.updates, r.followers_count) for r in resumed.collect()}
    want = python_users(dimensions.user_snapshots(week))
    assert got == want and any(updates for _, _, updates, _ in got.values())
    again = merge_users_by_day(spark, dimensions.user_snapshots(early), f"{tmp_dir}/users")
    assert rows_of(spark_rows(again)) == rows_of(spark_rows(resumed))


def test_posts_merge_twice(spark, tmp_dir):
    root = sf_dir("sf0.01")
    old = dimensions.post_observations(archive.statuses(spark, root))
    new = dimensions.post_observations(lines.accepted(spark, root))
    merge_posts_table(spark, old, f"{tmp_dir}/posts", "statuses")
    once = merge_posts_table(spark, new, f"{tmp_dir}/posts", "status_lines")
    twice = merge_posts_table(spark, new, f"{tmp_dir}/posts", "status_lines")
    assert rows_of(spark_rows(once)) == rows_of(spark_rows(twice))
    want = {}
    for origin, rows in (("statuses", old.collect()), ("status_lines", new.collect())):
        for r in rows:
            day, rt, fav, seen = want.get(r.id, (dt.date.min, None, None, set()))
            if r.collect_date > day:
                day, rt, fav, seen = r.collect_date, None, None, set()
            if r.collect_date == day:
                most = lambda a, b: b if a is None else a if b is None else max(a, b)
                want[r.id] = (day, most(rt, r.rt), most(fav, r.fav), seen | {origin})
    want = {i: (day, rt, fav, "status_lines" if "status_lines" in seen else "statuses") for i, (day, rt, fav, seen) in want.items()}
    assert {r.id: tuple(r)[1:] for r in once.collect()} == want
