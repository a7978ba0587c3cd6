-- Daily sums of the reports in $1.
SELECT dt, atm_id, first(region ORDER BY seq) FILTER (region IS NOT NULL) AS region,
    sum(@or_zero(withdrawn_kwd)) AS withdrawn_kwd, sum(@or_zero(withdraw_count)) AS withdraw_count,
    sum(@or_zero(deposited_kwd)) AS deposited_kwd, sum(@or_zero(deposit_count)) AS deposit_count,
    count(*) AS n_reports
FROM $1
GROUP BY dt, atm_id
