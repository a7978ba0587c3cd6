SELECT seq, dup_flag FROM atm_feed WHERE NOT @flagged(dup_flag)
