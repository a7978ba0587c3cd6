SELECT seq, @day(dt) AS dt, @time(reported_dt) AS reported_dt FROM atm_feed
