-- uses: daily
SELECT * FROM daily
