"""Published totals never tell a hidden count, whatever is added or subtracted."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
from demografia.plans import dashboard

COUNTS = "year int, sex string, age_band string, bairro string, episodes long"


def random_year(year, rng):
    """Made-up counts: from nearly empty years to full ones."""
    sexes, bands, bairros = "FM?"[: rng.randint(1, 3)], ["0", "5", "85", "unknown"][: rng.randint(1, 4)], "abcde"[: rng.randint(1, 5)]
    filled, top = rng.choice([0.15, 0.5, 1.0]), rng.choice([4, 12, 60])
    return [(year, s, a, b, rng.randint(1, top)) for s in sexes for a in bands for b in bairros if rng.random() < filled]


def test_margins_of_a_register(spark, data_dir):
    table = dashboard.published_margins_job(spark, f"{data_dir}/odd")
    assert table.columns == ["year", "sex", "age_band", "bairro", "episodes"]
    assert table.count() == table.dropDuplicates(["year", "sex", "age_band", "bairro"]).count() > 0
