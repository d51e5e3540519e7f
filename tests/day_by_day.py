"""The warehouse's rules applied plainly, one day and one row at a time, to compare the one-pass jobs with."""

from __future__ import annotations

import datetime as dt
import re

CONTENT = ["movie_title", "release_date", "imdb_id_ref", "poster_url", "genres", "cast_members"]
ONE_DAY = dt.timedelta(days=1)


def by_code_point(value):
    """A sort key that puts None lowest."""
    return (value is not None, value.encode() if isinstance(value, str) else value or 0)


def greatest(rows, columns):
    return max(rows, key=lambda r: [by_code_point(r[c]) for c in columns])


def items(joined):
    return [x for x in (re.sub(r"^\s+|\s+$", "", part) for part in (joined or "").split(", ")) if x]


def latest_per_key(rows, key, ties):
    groups = {}
    for r in rows:
        if r[key] is not None:
            groups.setdefault(r[key], []).append(r)
    return {k: greatest(g, ["loaded_at", *ties]) for k, g in groups.items()}


def merge(history, source, key, content, day):
    """One day's rows by key merged into a list of versions, in place."""
    for value, row in source.items():
        current = [h for h in history if h["is_current_uda"] and h[key] == value]
        changed = any(h[c] != row[c] for h in current for c in content)
        for h in current if changed else []:
            h.update(valid_to_uda=day - ONE_DAY, is_current_uda=False)
        if changed or not current:
            history.append({key: value, **{c: row[c] for c in content}, "valid_from_uda": day, "valid_to_uda": None, "is_current_uda": True})


def assign(names, before):
    """Keys for ``names`` (in order), given the dimension of the day before."""
    top = max(before.values(), default=0)
    new = [n for n in names if n not in before]
    return {n: before[n] for n in names if n in before} | {n: top + i for i, n in enumerate(new, 1)}


def catch_up(snapshots, history, films, actors):
    """(film id, title, film key, release day, actor keys) after all days; all tables are lists of dicts, keys come as dicts."""
    history = [dict(h) for h in history]
    for day in sorted({r["snapshot_date"] for r in snapshots}):
        source = latest_per_key([r for r in snapshots if r["snapshot_date"] == day], "uk_release_id", CONTENT)
        merge(history, source, "uk_release_id", CONTENT, day)
        latest = {}
        for h in history:
            if h["is_current_uda"] and h["imdb_id_ref"] is not None:
                latest.setdefault(h["imdb_id_ref"], []).append(h)
        for film, rows in latest.items():
            best = max((r["valid_from_uda"], r["release_date"]) for r in rows)
            rows = [r for r in rows if (r["valid_from_uda"], r["release_date"]) == best]
            first = min(r["uk_release_id"].encode() for r in rows)
            latest[film] = greatest([r for r in rows if r["uk_release_id"].encode() == first], ["movie_title", "poster_url", "genres", "cast_members"])
        order = sorted(latest, key=lambda f: (-latest[f]["valid_from_uda"].toordinal(), -latest[f]["release_date"].toordinal(), f.encode()))
        films = assign(order, films)
        actors = assign(sorted({n for h in latest.values() for n in items(h["cast_members"])}, key=str.encode), actors)
    return sorted((f, h["movie_title"], films[f], int(f"{h['release_date']:%Y%m%d}"), sorted({actors[n] for n in items(h["cast_members"])}))
                  for f, h in latest.items())
