SELECT count(*) AS total_rows FROM clean WHERE year BETWEEN 2015 AND 2024
