-- uses: request_rows
SELECT DISTINCT dt, atm_id FROM request_rows
