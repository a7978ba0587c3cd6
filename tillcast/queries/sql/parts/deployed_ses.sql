SELECT * REPLACE (
    @finite(ses_level_kwd) AS ses_level_kwd, @finite(ses_level_cnt) AS ses_level_cnt,
    @finite(alpha_kwd) AS alpha_kwd, @finite(alpha_cnt) AS alpha_cnt
)
FROM stored_ses_params
