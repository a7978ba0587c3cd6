-- How the machine-days in $1 compare with their grid.
SELECT n_machines, n_days, n_forecasts, n_machines * n_days - n_forecasts AS shortfall,
    (SELECT count(*) FROM (@cells_for($1)) ANTI JOIN $1 USING (atm_id, dt)) AS n_missing,
    (SELECT count(*) FROM $1 ANTI JOIN actuals USING (atm_id)) AS n_unknown
FROM (
    SELECT (SELECT count(DISTINCT atm_id) FROM actuals) AS n_machines, count(DISTINCT dt) AS n_days,
        count(*) AS n_forecasts
    FROM $1
)
