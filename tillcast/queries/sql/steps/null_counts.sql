-- uses: typed_feed
SELECT count(*) - count(COLUMNS(*)) AS 'n_null_\0'
FROM (SELECT * EXCLUDE (seq, dup_flag, report_day, flagged) FROM typed_feed)
