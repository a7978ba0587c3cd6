-- uses: keyed_feed
SELECT atm_id, count(*) AS estimated_reports, (SELECT count(*) FROM keyed_feed) AS n_total
FROM keyed_feed
GROUP BY atm_id
HAVING count(*) >= 0.015 * (SELECT count(*) FROM keyed_feed)
