SELECT count(*) AS profile_count FROM snap
