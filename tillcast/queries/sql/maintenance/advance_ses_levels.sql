-- uses: history, deployed_ses
WITH news AS (
    SELECT atm_id, list(withdrawn_kwd ORDER BY dt, seq) AS amounts, list(withdraw_count ORDER BY dt, seq) AS counts,
        count(*) AS n, max(dt) AS last_dt
    FROM history JOIN deployed_ses USING (atm_id)
    WHERE last_train_dt IS NULL OR dt > last_train_dt
    GROUP BY atm_id
), starts AS (
    SELECT *, if(alpha_kwd BETWEEN 0 AND 1, alpha_kwd, 0.3) AS a, if(alpha_cnt BETWEEN 0 AND 1, alpha_cnt, 0.3) AS c
    FROM deployed_ses LEFT JOIN news USING (atm_id)
)
SELECT atm_id,
    list_reduce(list_prepend(@or_zero(ses_level_kwd), amounts), lambda level, y: a * y + (1 - a) * level)
        AS ses_level_kwd,
    list_reduce(list_prepend(@or_zero(ses_level_cnt), counts), lambda level, y: c * y + (1 - c) * level)
        AS ses_level_cnt,
    coalesce(n, 0) AS n_new, coalesce(last_dt, last_train_dt) AS last_train_dt
FROM starts
