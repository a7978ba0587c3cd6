-- uses: history
SELECT atm_id, measure, CAST(round(alpha * 100) AS INT) AS alpha_percent, if(sse < 1e-9, 0, sse) AS sse,
    level AS final_level, n AS n_used
FROM (@grid_of(history))
