-- The five history features of the measure $1, given the windows days, week and fortnight.
lag($1, 1) OVER days AS $1_lag1,
lag($1, 7) OVER days AS $1_lag7,
lag($1, 14) OVER days AS $1_lag14,
CASE WHEN count($1) OVER week >= 4 THEN avg($1) OVER week END AS $1_ma7,
CASE WHEN count($1) OVER fortnight >= 8 THEN avg($1) OVER fortnight END AS $1_ma14
