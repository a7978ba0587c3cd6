-- uses: distinct_requests
SELECT *, CAST(dayname(dt) IN ('Friday', 'Saturday') AS INT) AS is_weekend FROM distinct_requests
