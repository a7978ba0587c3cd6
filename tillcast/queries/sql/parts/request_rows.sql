SELECT * FROM (SELECT @day(dt) AS dt, @text(atm_id) AS atm_id FROM forecast_requests)
WHERE dt IS NOT NULL AND atm_id IS NOT NULL
