"""Encoders against decoders on the landed message log, and the model's quality."""

from pyspark.sql import functions as F
from tilewise.operators import model
from tilewise.plans import vehicles
from tilewise.sources.tables import read_table


def test_predictability_auc(spark, tables_dir):
    scored = vehicles.predictability_model(spark, tables_dir).cache()
    assert scored.filter((F.col("p_unpredictable") < 0) | (F.col("p_unpredictable") > 1)).count() == 0
    n = scored.count()
    auc = model.roc_auc(scored, read_table(spark, tables_dir, "position_reports"))
    assert auc >= (0.62 if n >= 5000 else 0.55)
