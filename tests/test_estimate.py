"""The rent model beats a constant guess on held-out properties."""

from __future__ import annotations

import statistics

from pyspark.sql import functions as F

from leaselake import entrypoints as q
from leaselake.operators.estimate import fit_rent_model, plausible_rent, predict_rent
from leaselake.plans.layers import Layers
from leaselake.sources.tables import read_tables


def test_held_out_accuracy(spark, sf_medium):
    props = Layers(read_tables(spark, sf_medium)).silver_property.where(plausible_rent())
    held_out = F.pmod(F.xxhash64("property_id"), F.lit(5)) == 0
    train, test = props.where(~held_out), props.where(held_out)
    model = fit_rent_model(train.select("property_id", "purchase_price", "area_m2", "city_id", "monthly_rent"))
    scored = predict_rent(model, test.select("property_id", "purchase_price", "area_m2", "city_id")).join(
        test.select("property_id", "monthly_rent"), "property_id"
    )
    pairs = [(r.estimated_rent, r.monthly_rent) for r in scored.collect()]
    assert len(pairs) > 100
    model_error = statistics.median(abs(e - a) / a for e, a in pairs)
    constant = statistics.median(r.monthly_rent for r in train.select("monthly_rent").collect())
    constant_error = statistics.median(abs(constant - a) / a for _, a in pairs)
    assert model_error < 0.5 * constant_error
    assert model_error < 0.2


def test_every_implausible_property_gets_an_estimate(spark, sf_small):
    got = q.rent_estimate_model(spark, sf_small).collect()
    assert got
    assert all(r.estimated_rent is not None and r.estimated_rent > 0 for r in got)
    assert all(r.monthly_rent is None or r.monthly_rent <= 0 or r.reason == "outside_price_band" for r in got)
