-- uses: daily
SELECT * EXCLUDE (n_reports) FROM daily
