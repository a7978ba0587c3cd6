-- uses: daily
WITH RECURSIVE trims AS (
    SELECT atm_id, count(*) AS n_days, 0 AS n_rounds, list(withdrawn_kwd) AS kept FROM daily GROUP BY atm_id
    UNION ALL
    SELECT atm_id, n_days, n_rounds + 1, [amount FOR amount IN kept IF amount <= ceiling]
    FROM (SELECT *, list_avg(kept) + 3 * list_stddev_pop(kept) + 1e-6 AS ceiling FROM trims)
    WHERE list_max(kept) > ceiling
)
SELECT atm_id, n_days, n_rounds, n_days - len(kept) AS n_removed, list_avg(kept) AS mean_kwd,
    list_avg(kept) + 3 * list_stddev_pop(kept) AS limit_kwd
FROM trims
QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY atm_id)
