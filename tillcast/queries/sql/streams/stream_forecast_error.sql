-- uses: actuals, submissions
SELECT dt, count(*) AS n_pairs, @rms(miss) AS rmse_kwd, avg(abs(miss)) AS mae_kwd
FROM (
    SELECT dt, @or_zero(withdrawn_kwd) - @or_zero(amount) AS miss
    FROM actuals JOIN submissions USING (atm_id, dt) WHERE withdrawn_kwd IS NOT NULL
)
GROUP BY dt
