-- uses: daily, keyed_feed
WITH chosen AS (
    SELECT d.atm_id, d.dt, any_value(d.withdrawn_kwd) AS actual_kwd, max(report) AS latest,
        max(report) FILTER (report_day IS NULL OR report_day <= d.dt) AS known
    FROM daily AS d
    LEFT JOIN (SELECT *, {dt: dt, seq: seq, amount: withdrawn_kwd} AS report FROM keyed_feed) AS r
        ON r.atm_id = d.atm_id AND r.dt < d.dt
    GROUP BY d.atm_id, d.dt
)
SELECT atm_id, dt, actual_kwd, @or_zero(latest.amount) AS hindsight_kwd, @or_zero(known.amount) AS as_reported_kwd,
    known.dt AS source_dt
FROM chosen
