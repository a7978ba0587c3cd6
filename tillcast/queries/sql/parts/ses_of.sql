-- The smoothing parameters for the history in $1.
WITH tied AS (
    SELECT *, min(sse) OVER (PARTITION BY atm_id, measure) AS lowest
    FROM (@grid_of($1))
    QUALIFY sse <= lowest + 1e-9 * (1 + lowest)
), chosen AS (
    SELECT atm_id, measure, arg_min(level, alpha) AS level, if(n = 1, 3e-1, min(alpha)) AS alpha, n, last_dt
    FROM tied GROUP BY atm_id, measure, n, last_dt
)
SELECT atm_id, a.level AS ses_level_kwd, c.level AS ses_level_cnt, a.alpha AS alpha_kwd, c.alpha AS alpha_cnt,
    a.n AS n_used_kwd, c.n AS n_used_cnt, a.last_dt AS last_train_dt
FROM chosen AS a JOIN chosen AS c USING (atm_id)
WHERE a.measure = 'withdrawn_kwd' AND c.measure = 'withdraw_count'
