-- uses: typed_feed
SELECT seq, @or_zero(withdrawn_kwd) AS withdrawn_kwd, @or_zero(withdraw_count) AS withdraw_count,
    @or_zero(deposited_kwd) AS deposited_kwd, @or_zero(deposit_count) AS deposit_count
FROM typed_feed
