-- uses: daily, file_sums
SELECT atm_id, dt, sum(withdrawn_kwd) AS withdrawn_kwd, sum(withdraw_count) AS withdraw_count,
    sum(deposited_kwd) AS deposited_kwd, sum(deposit_count) AS deposit_count,
    CAST(sum(n_reports) AS BIGINT) AS n_reports,
    if(count(*) = 2, 'updated', min(alone)) AS action
FROM (SELECT *, 'kept' AS alone FROM daily UNION ALL SELECT *, 'inserted' FROM file_sums)
GROUP BY atm_id, dt
