-- Every machine with actuals on every day of the forecasts in $1.
SELECT atm_id, unnest(days) AS dt
FROM (SELECT atm_id, (SELECT list(DISTINCT dt) FROM $1) AS days FROM actuals GROUP BY atm_id)
