-- uses: history
WITH marked AS (
    SELECT *, dt < max(dt) OVER (PARTITION BY atm_id ORDER BY seq) AS late FROM history
), punctual AS (
    SELECT * FROM marked WHERE NOT late
)
SELECT * FROM (@ses_of(punctual))
JOIN (SELECT atm_id, count(*) FILTER (late) AS n_late FROM marked GROUP BY atm_id) USING (atm_id)
