-- uses: typed_feed, typed_actuals, typed_submissions
WITH reported AS (
    SELECT dt, atm_id, withdrawn_kwd AS amount, withdraw_count AS number FROM typed_feed
), asked AS (
    SELECT @day(dt) AS dt, @text(atm_id) AS atm_id, 0 AS amount, 0 AS number FROM forecast_requests
), counted AS (
    SELECT dt, atm_id, withdrawn_kwd AS amount, withdraw_count AS number FROM typed_actuals
)
SELECT 'atm_feed' AS source, * FROM (@summary_of(reported))
UNION ALL SELECT 'forecast_requests', * REPLACE (NULL AS n_null_amount, NULL AS n_null_count) FROM (@summary_of(asked))
UNION ALL SELECT 'atm_actuals', * FROM (@summary_of(counted))
UNION ALL SELECT 'submitted_forecasts', * FROM (@summary_of(typed_submissions))
