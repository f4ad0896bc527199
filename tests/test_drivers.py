"""Subgroup effects against a brute-force computation, and jobs that must write or send once."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from growthkit.operators import drivers
from growthkit.plans import jobs
from growthkit.sources import load_tables


def test_subgroup_effects_equal_brute_force(spark, odd):
    users = load_tables(spark, odd).users("ab_variant", "activated", *drivers.SUBGROUPS)
    rows = [r for r in users.collect() if r.ab_variant in ("control", "treatment")]
    want = {}
    for dimension in drivers.SUBGROUPS:
        for r in rows:
            value = r[dimension]
            if dimension == "country" and value is not None:
                value = value.strip().upper()
            arms = want.setdefault((dimension, value), {"control": [], "treatment": []})
            arms[r.ab_variant].append(r.activated)
    p_values = {}
    for key, arms in want.items():
        c, t = arms["control"], arms["treatment"]
        share = (sum(c) + sum(t)) / (len(c) + len(t))
        if c and t and 0 < share < 1:
            z = (sum(t) / len(t) - sum(c) / len(c)) / math.sqrt(share * (1 - share) * (1 / len(c) + 1 / len(t)))
            p_values[key] = math.erfc(abs(z) / math.sqrt(2))
    got = {(r.dimension, r.value): r for r in drivers.experiment_subgroup_effects(users).collect()}
    assert set(got) == set(want)
    for key, r in got.items():
        assert (r.n_control, r.n_treatment) == (len(want[key]["control"]), len(want[key]["treatment"]))
        if key not in p_values:
            assert r.p_value is None and r.p_adjusted is None and not r.significant
            continue
        adjusted = min(1, min(len(p_values) * p / sum(q <= p for q in p_values.values())
                              for p in p_values.values() if p >= p_values[key]))
        assert math.isclose(r.p_value, p_values[key], rel_tol=1e-9)
        assert math.isclose(r.p_adjusted, adjusted, rel_tol=1e-9)


def test_reading_the_ledger_sends_nothing(spark, odd, scratch_dir):
    def sender(batch):
        with open(f"{scratch_dir}/calls", "a") as calls:
            calls.write("x")
        return 200

    ledger = jobs.deliver_batches(spark, odd, sender, pause=0)
    for _ in range(3):
        batches = ledger.collect()[0].batches
    assert os.path.getsize(f"{scratch_dir}/calls") == batches


def test_repeated_payloads_spread_over_batches(spark):
    from growthkit.operators import export
    same = spark.range(25_000).select(F.lit("a").alias("insert_id"), F.lit("{}").alias("payload"))
    batches = export.batch_payloads(same, size=100).collect()
    assert sum(r.n_events for r in batches) == 25_000
    assert len({r.batch_id // 1_000_000 for r in batches}) > 200
    assert max(r.n_events for r in batches) <= 100
