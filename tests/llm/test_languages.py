"""The language model and the fits it expects rest on every labelled text. All rows are made up for the tests."""

import numpy as np
import pytest

from gamepulse.llm import languages


def test_every_labelled_text_is_learned(spark):
    rows = 30_000
    model = languages.learn(spark.range(rows).selectExpr("concat(id, 'a') text", "'en' lang"))
    counts = np.exp(model.log_shares[0] - model.log_shares[0].min()) / 2 - 0.5  # cells start at one half
    assert counts.sum() == pytest.approx(languages.ORDERS * rows)


def test_low_fits_count_every_rightly_predicted_text(spark):
    found = spark.range(30_000).selectExpr("if(id % 3 = 0, null, 'en') lang", "if(id % 3 = 1, 'en', 'de') lang_pred", "cast(id as double) fit")
    assert languages.low_fits(found, 0.5) == {"en": pytest.approx(15_000, abs=10)}
