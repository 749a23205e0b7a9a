"""Version histories against a plain walk through each key's states."""

from __future__ import annotations

import datetime as dt
import posixpath
import random

from admitflow.operators.history import extend_history
from admitflow.sources.keyed import KeyedStore, read_store
from admitflow.workspace import folder_names, shared_root

STATE = "id bigint, record struct<a: int, b: string>, valid_from timestamp_ntz, file_name string"
START = dt.datetime(2026, 3, 1)


def made_up_states(rng, first_hour, last_hour):
    """Few values and several states a day, so that many states repeat the one before."""
    rows = []
    for key in [*range(40), None]:
        for hour in sorted(rng.sample(range(first_hour, last_hour), rng.randrange(0, 12))):
            record = (rng.choice([1, 2, None]), rng.choice(["", None]))
            rows.append((key, record, START + dt.timedelta(hours=hour), f"f{hour:03d}"))
    return rows


def expected(states, known):
    found = []
    for key in {s[0] for s in states} - {None}:
        versions = [v for v in known if v[0] == key]
        for state in sorted((s for s in states if s[0] == key), key=lambda s: s[2:]):
            if not versions or versions[-1][1] != state[1]:
                versions.append((*state, versions[-1][4] + 1 if versions else 1))
        found += [(*now, after[2] if after else None) for now, after in zip(versions, [*versions[1:], None])]
    return sorted(found, key=repr)


def rows_of(df):
    rows = df.select("id", "record", "valid_from", "file_name", "version", "valid_to").collect()
    return sorted(((r.id, tuple(r.record), *r[2:]) for r in rows), key=repr)


def test_histories_equal_a_walk_through_the_states(spark):
    rng = random.Random(5)
    early, late = made_up_states(rng, 0, 60), made_up_states(rng, 60, 120)
    none = spark.createDataFrame([], f"{STATE}, version int")
    first = rows_of(extend_history(spark.createDataFrame(early, STATE), none, "id"))
    assert first == expected(early, [])
    still_open = [v[:5] for v in first if v[5] is None]
    second = rows_of(extend_history(spark.createDataFrame(late, STATE), spark.createDataFrame(still_open, f"{STATE}, version int"), "id"))
    assert second == expected(late, still_open)


def test_the_states_of_a_first_history_are_read_once_and_not_stored_again(spark, tmp_path):
    seen = spark.sparkContext.accumulator(0)
    steps = posixpath.join(shared_root(spark), "admitflow", "steps")
    stored = folder_names(spark, steps)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    states = made_up_states(random.Random(6), 0, 60)
    none = read_store(spark, KeyedStore(str(tmp_path), "id"), f"{STATE}, version int")
    extend_history(spark.createDataFrame(states, STATE).mapInArrow(counted, STATE), none, "id").collect()
    assert seen.value == len(states)
    assert folder_names(spark, steps) == stored
