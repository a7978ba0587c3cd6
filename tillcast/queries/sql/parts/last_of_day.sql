-- The keyed row with the highest seq of each machine and day in $1.
SELECT * FROM $1
WHERE dt IS NOT NULL AND atm_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY atm_id, dt ORDER BY seq DESC) = 1
