"""Queries compared with their reference SQL over the same tables."""

import pytest

from compare import assert_same, duck
from precinct.plans import cities, laundering, profiles


@pytest.mark.parametrize("query,sql", [
    (laundering.transaction_amount_summary, laundering.TRANSACTION_AMOUNT_SUMMARY_SQL),
    (laundering.transaction_enrichment, laundering.TRANSACTION_ENRICHMENT_SQL),
    (laundering.transaction_null_profile, laundering.TRANSACTION_NULL_PROFILE_SQL),
    (cities.iucr_radix_codes, cities.IUCR_RADIX_CODES_SQL),
    (profiles.complaints_csv_roundtrip, profiles.COMPLAINTS_CSV_ROUNDTRIP_SQL),
])
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_query_matches_reference_sql(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    assert_same(query(spark, base).collect(), duck(base, sql))
