-- uses: usable_feed
SELECT coalesce(region, 'unknown') AS region, @month(dt) AS month_start, count(*) AS n_reports,
    count(*) - count(delay) AS n_unknown, count(*) FILTER (delay < 0) AS n_early, count(*) FILTER (delay > 1) AS n_late,
    quantile_cont(delay, 0.5) AS median_delay, quantile_cont(delay, 0.99) AS p99_delay,
    CAST(max(delay) AS INT) AS max_delay
FROM (SELECT *, report_day - dt AS delay FROM usable_feed)
GROUP BY 1, 2
