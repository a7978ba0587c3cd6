-- The counts that every input has, over the typed rows in $1.
SELECT count(*) AS n_rows, count(*) - count(dt) AS n_null_dt, count(*) - count(atm_id) AS n_null_id,
    min(dt) FILTER (keyed) AS first_dt, max(dt) FILTER (keyed) AS last_dt,
    count(DISTINCT atm_id) FILTER (keyed) AS n_machines,
    count(*) FILTER (keyed) - count(DISTINCT (atm_id, dt)) FILTER (keyed) AS n_duplicate_keys,
    count(*) FILTER (keyed AND amount IS NULL) AS n_null_amount,
    count(*) FILTER (keyed AND number IS NULL) AS n_null_count
FROM (SELECT *, dt IS NOT NULL AND atm_id IS NOT NULL AS keyed FROM $1)
