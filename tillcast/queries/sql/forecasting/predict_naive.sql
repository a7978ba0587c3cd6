-- uses: request_rows, deployed
SELECT dt, atm_id, @or_zero(amount) AS predicted_withdrawn_kwd, @whole(number) AS predicted_withdraw_count
FROM request_rows LEFT JOIN (SELECT * FROM deployed WHERE model = 'naive') USING (atm_id)
