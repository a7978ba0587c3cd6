-- uses: distinct_requests, daily
WITH latest AS (
    SELECT r.dt, r.atm_id, d.dt AS seen, d.withdrawn_kwd
    FROM distinct_requests AS r
    LEFT JOIN daily AS d ON d.atm_id = r.atm_id AND isodow(d.dt) = isodow(r.dt) AND d.dt < r.dt
    QUALIFY row_number() OVER (PARTITION BY r.atm_id, r.dt ORDER BY d.dt DESC) <= 4
)
SELECT dt, atm_id, coalesce(avg(withdrawn_kwd), 0) AS predicted_withdrawn_kwd,
    coalesce(arg_max(withdrawn_kwd, seen), 0) AS last_same_weekday_kwd, CAST(count(seen) AS INT) AS n_used
FROM latest
GROUP BY dt, atm_id
