-- uses: distinct_requests, deployed
WITH blend AS (
    SELECT atm_id, avg(amount) AS mean, avg(number) AS number, min(amount) AS low, max(amount) AS high,
        count(amount) AS n
    FROM (SELECT atm_id, @clipped(amount) AS amount, @clipped(number) AS number FROM deployed)
    GROUP BY atm_id
)
SELECT dt, atm_id, @or_zero(mean) AS predicted_withdrawn_kwd, @nearly_whole(number) AS predicted_withdraw_count,
    @or_zero(low) AS low_kwd, @or_zero(high) AS high_kwd, CAST(@or_zero(n) AS INT) AS n_models
FROM distinct_requests LEFT JOIN blend USING (atm_id)
