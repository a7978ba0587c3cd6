-- All three models' parameters for the history in $1.
SELECT * FROM (@naive_of($1)) JOIN (@average_of($1)) USING (atm_id) JOIN (@ses_of($1)) USING (atm_id)
