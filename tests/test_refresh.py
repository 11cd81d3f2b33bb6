"""The report refresh writes each report's rows, matching the individual report jobs."""

from carechain import jobs


def test_refresh_counts_match_reports(spark, small_dir):
    counts = {r[0]: r[1] for r in jobs.refresh_report_tables(spark, small_dir).collect()}
    assert len(counts) == 12
    for name, job in [("hospital_total_expenditure", jobs.hospital_total_expenditure),
                      ("manufacturer_catalog_report", jobs.manufacturer_catalog_report),
                      ("business_search", jobs.business_search), ("get_user_types", jobs.get_user_types)]:
        assert counts[name] == job(spark, small_dir).count()
