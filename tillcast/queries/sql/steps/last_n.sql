-- uses: daily
SELECT *, CAST(row_number() OVER (PARTITION BY atm_id ORDER BY dt DESC) AS INT) AS recency
FROM daily QUALIFY recency <= 7
