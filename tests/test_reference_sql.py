"""Every query that has reference SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from farebox.plans import exports, quality, users
from farebox.plans.sql import names, reference_sql
from helpers import assert_same_rows, duckdb_rows, rows_of

JOBS = {
    "attribute_max_text": quality.run_attribute_max_text,
    "orphan_attributes": quality.run_orphan_attributes,
    "headers_without_attributes": quality.run_headers_without_attributes,
    "meta_key_profile": quality.run_meta_key_profile,
    "key_variants": quality.run_key_variants,
    "users_by_signup": users.run_users_by_signup,
    "conflicting_attribute_values": quality.run_conflicting_attribute_values,
    "status_conflicts": quality.run_status_conflicts,
    "heaviest_posts": quality.run_heaviest_posts,
    "bookings_by_status": quality.run_bookings_by_status,
    "shared_emails": users.run_shared_emails,
    "attribute_dump_reload": exports.run_attribute_dump_reload,
    "export_record_recovery": exports.run_export_record_recovery,
}


def test_every_reference_has_a_job():
    assert set(names()) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference(spark, request, name, which):
    tables_dir = request.getfixturevalue(which)
    got = rows_of(JOBS[name](spark, tables_dir))
    want = duckdb_rows(tables_dir, reference_sql(name))
    assert_same_rows(got, want)
