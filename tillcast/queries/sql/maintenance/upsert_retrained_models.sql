-- uses: train_ses, deployed_ses
WITH retrained AS (
    SELECT fresh.*, if(was.atm_id IS NULL, 'inserted', 'updated') AS action
    FROM train_ses AS fresh LEFT JOIN deployed_ses AS was ON was.atm_id = fresh.atm_id
    WHERE was.last_train_dt IS NULL OR fresh.last_train_dt > was.last_train_dt
)
SELECT * FROM retrained
UNION ALL SELECT *, 'kept' FROM deployed_ses ANTI JOIN retrained USING (atm_id)
