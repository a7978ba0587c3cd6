-- uses: daily
SELECT atm_id, dt, withdrawn_kwd, withdrawn_kwd - if(recycles, deposited_kwd, 0) AS drawn_kwd
FROM daily LEFT JOIN atm_cassettes USING (atm_id)
