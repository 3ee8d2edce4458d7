SELECT * FROM current_obs
