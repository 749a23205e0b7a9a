"""Merging landing files in several runs, also after one that stopped halfway."""

from __future__ import annotations

import os
import posixpath
import random

import pytest
from pyspark.sql import functions as F

from admitflow.plans import landing
from admitflow.presets import BRONZE_COLUMNS
from admitflow.sources.keyed import KeyedStore, _folders

HEADER = ",".join(name for name, _ in BRONZE_COLUMNS)
PLACEHOLDER = 99999999


def write_file(root, number, ids, seed):
    """A made-up landing file; few values, so that records often stay the same."""
    rng = random.Random(seed)
    lines = [HEADER]
    for dni in ids:
        lines.append(f"{dni},Ana,{rng.choice([20, 21])},7.5,Ciencias,Murcia,true,Online,{rng.choice(['Grado', ''])},2024,60,1")
    path = os.path.join(root, f"f{number:03d}.csv")
    with open(path, "w", encoding="utf-8") as out:
        out.write("\n".join(lines))
    stamp = 1_780_000_000 + number * 20_000
    os.utime(path, (stamp, stamp))


def deliver(root, numbers):
    for number in numbers:
        rng = random.Random(number)
        write_file(root, number, [*rng.choices(range(1, 30), k=12), PLACEHOLDER, "", PLACEHOLDER], number)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("merge", [landing.gold_upsert, landing.applicant_history])
def test_merging_in_steps_equals_merging_at_once(spark, tmp_path, monkeypatch, merge):
    root, steps, once = (str(tmp_path / name) for name in ("landing", "steps", "once"))
    os.makedirs(root)
    deliver(root, range(5))
    real = landing.commit

    def stopped(store, keyed, touched, added):
        real(store, keyed, touched, added | {"more": spark.range(1).select(F.raise_error(F.lit("stopped")))})

    for numbers in (range(5, 6), range(6, 14)):
        with monkeypatch.context() as patch:
            patch.setattr(landing, "commit", stopped)
            with pytest.raises(Exception, match="stopped"):
                merge(spark, root, steps)
        first = rows(merge(spark, root, steps))
        assert rows(merge(spark, root, steps)) == first
        deliver(root, numbers)
    assert rows(merge(spark, root, steps)) == rows(merge(spark, root, once))


def test_history_of_the_placeholder_id(spark, tmp_path):
    root = str(tmp_path / "landing")
    os.makedirs(root)
    deliver(root, range(12))
    found = landing.applicant_history(spark, root, str(tmp_path / "tables")).filter(F.col("dni") == PLACEHOLDER)
    versions = sorted(found.collect(), key=lambda r: r.version)
    assert [r.version for r in versions] == list(range(1, len(versions) + 1)) and len(versions) > 3
    for now, after in zip(versions, versions[1:]):
        assert now.valid_to == after.valid_from and (now.edad, now.programa_elegido) != (after.edad, after.programa_elegido)
    assert versions[-1].valid_to is None


def test_a_small_delivery_writes_few_partitions(spark, tmp_path):
    root, location = str(tmp_path / "landing"), str(tmp_path / "tables")
    os.makedirs(root)
    write_file(root, 0, range(1, 400), 0)
    landing.gold_upsert(spark, root, location)
    store = KeyedStore(posixpath.join(location, "gold.db", "ml_features_by_dni"), "dni")
    before = {f for n, _, f in _folders(spark, store) if n == "keyed"}
    write_file(root, 1, [7, 8], 1)
    merged = landing.gold_upsert(spark, root, location)
    after = {f for n, _, f in _folders(spark, store) if n == "keyed"}
    assert merged.count() == 399 and len(before) > 50 and 1 <= len(after - before) <= 2
