"""Compare the closed-form models with their reference SQL queries."""

import pytest

from bannercast.models import accounts, bundles, forecasts, sql
from tests.support import assert_matches_sql

MODELS = [
    accounts.linked_creator_accounts,
    forecasts.audience_trend,
    bundles.category_bundles,
]


@pytest.mark.parametrize("model", MODELS)
def test_model_matches_reference_sql(spark, data_dir, model):
    assert_matches_sql(
        model(spark, data_dir), getattr(sql, model.__name__.upper()), data_dir
    )
