"""Test workflow tuning against a recipe and model refitted manually on each fold."""

import numpy as np
import pandas as pd
import pytest
from spokecast.operators import recipe
from spokecast.operators.frames import METHOD_LIMIT, allow_wide_rows
from spokecast.operators.stacking import drop_duplicate_candidates


def test_wide_rows_set_codegen_method_limit_unless_already_configured(spark):
    session = spark.newSession()
    session.conf.set(METHOD_LIMIT, "9000")
    allow_wide_rows(session, 60)
    assert session.conf.get(METHOD_LIMIT) == "9000"
    session.conf.unset(METHOD_LIMIT)
    allow_wide_rows(session, 12)
    assert session.conf.get(METHOD_LIMIT, None) is None
    allow_wide_rows(session, 60)
    assert session.conf.get(METHOD_LIMIT) == "8000"


def test_stacking_many_candidates_sets_codegen_method_limit(spark):
    session = spark.newSession()
    session.conf.unset(METHOD_LIMIT)
    predictions_expr = "transform(sequence(1, 60), j -> double(j + id)) AS x"
    _, unique_candidates = drop_duplicate_candidates(
        session.range(3).selectExpr("id AS row_id", predictions_expr)
    )
    assert len(unique_candidates) == 60 and session.conf.get(METHOD_LIMIT) == "8000"
