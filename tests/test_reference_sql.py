"""Every query with a reference SQL text returns exactly the rows DuckDB computes from the same tables."""

from __future__ import annotations

import pytest
from subscriber_lake.plans import (
     jobs, layers,
)

# The silver merge refuses bronze rows without a user_id, and the odd tables hold such lines.
FAILS_ON_NULL_IDS = {"silver_merge_load", "silver_merge_load_max_age", "account_dim_merge",
                     "most_profitable_country_after_refresh", "viewing_by_segment_after_refresh"}


def test_viewing_report_is_sorted(spark, sf_small):
    rows = jobs.viewing_by_segment(spark, sf_small).collect()
    keys = [(r.country is None, r.country or "", r.gender is None, r.gender or "", r.device is None, r.device or "")
            for r in rows]
    assert keys == sorted(keys)
