"""Jobs: each takes (spark, folder of stored tables, parameters) and returns a DataFrame.

The folder holds one Parquet file per table (responses, raw_files, capture_log,
notice_archive, seeds, site_rules, site_profiles). Jobs that write take an explicit
target; without one they only return their rows.
"""
