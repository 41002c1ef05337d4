"""Keyword matches by blocks against a plain comparison of every query with every document."""

import random

import pytest
from tessera.plans import search


def test_matching_pairs_are_not_shuffled(spark, sf):
    plan = search.keyword_search(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan.partition("Exchange")[0]
